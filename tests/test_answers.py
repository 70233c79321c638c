"""Paying once for each text.  All texts here are made up for the tests."""

import collections

import pandas as pd
import pytest

from streamscore.operators import answers


class LostExecutor(BaseException):
    """Ends a task from within, as the loss of its machine would."""


class CountingModel:
    """Counts the requests for each prompt and is lost after ``left`` of them."""

    def __init__(self, left=None):
        self.asked, self.left = collections.Counter(), left

    def complete(self, prompt):
        if self.left is not None and sum(self.asked.values()) >= self.left:
            raise LostExecutor()
        self.asked[prompt] += 1
        if prompt.endswith("7"):
            raise OSError("the service is not available")
        return f" {len(prompt)}\n"

    def close(self):
        pass


def _batches():
    rows = pd.DataFrame({"text": [f"t{n}" for n in range(30)], "prompt": [f"p{n}" for n in range(30)]})
    return iter([rows[:17], rows[17:]])


def test_a_task_tried_again_pays_for_no_finished_text(spark, tmp_path):
    first, second = CountingModel(left=14), CountingModel()
    with pytest.raises(LostExecutor):
        list(answers.ask_in_portions(_batches(), str(tmp_path), "task", lambda: first, 4))
    saved = {r.text for r in answers.saved_scores(spark, str(tmp_path)).collect()}
    assert saved == {f"t{n}" for n in range(12)}
    list(answers.ask_in_portions(_batches(), f"file:{tmp_path}", "task", lambda: second, 4))
    assert set(second.asked) == {f"p{n}" for n in range(12, 30)} and set(second.asked.values()) == {1}
    calls = {r.text: r.calls for r in answers.requests_per_text(spark, str(tmp_path)).collect()}
    assert calls == {f"t{n}": 2 if 12 <= n < 16 else 1 for n in range(30)}
    scores = {r.text: r.sentiment for r in answers.saved_scores(spark, str(tmp_path)).collect()}
    assert scores == {f"t{n}": 0.0 if n % 10 == 7 else len(f"p{n}") for n in range(30)}
