import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs or full rows, over several partitions."""

    def build(rows):
        full = [r if len(r) == 5 else (r[0], r[1], "en", "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return build
