import os
import random
import re

import xxhash

from streamscore.llm.components import connected_components
from streamscore.llm.simhash import near_copies, near_links, simhash, without_near_copies


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _components(nodes, linked):
    """Smallest member of each node's component, by searching from every node."""
    home = {}
    for n in sorted(nodes):
        reached = [] if n in home else [n]
        while reached:
            one = reached.pop()
            if one not in home:
                home[one] = n
                reached += [m for m in nodes if m not in home and linked(one, m)]
    return home


def _near(a, b):
    return (a ^ b).bit_count() <= 4


def test_documents_against_brute_force(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    want = _components(prints, lambda a, b: _near(prints[a], prints[b]))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_copies(spark, folder).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in texts}


def test_links_connect_exactly_the_near(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for centre in list(prints)[:4]:  # dense groups, and chains that lead away from them
        for _ in range(60):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    want = _components(prints, _near)
    table = spark.createDataFrame(signed, "fingerprint long")
    for max_group in (20_000, 20):
        links = near_links(table, max_group=max_group).collect()
        pairs = {tuple(x % (1 << 64) for x in r) for r in links}
        assert all(_near(a, b) for a, b in pairs)
        linked = pairs | {(b, a) for a, b in pairs}
        assert _components(prints, lambda a, b: (a, b) in linked) == want


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (39, 3), (8, 9), (9, 8)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 3 for i in (3, *range(7, 40))} | {5: 5}
    assert connected_components(links.limit(0)).count() == 0


def test_odd_texts(documents):
    assert simhash(None) == simhash("") == simhash(" \n\t") == 0
    assert simhash("One  TWO\nthree") == _fingerprint("one two three") != simhash("one two ÉTÉ")
    text = " ".join(f"w{i}" for i in range(60_000))
    docs = documents([(3, text), (1, text + " end"), (2, None), (4, ""), (5, "a b c d e"), (5, "a b c d e")])
    assert sorted(r.doc_id for r in without_near_copies(docs).collect()) == [1, 2, 5]
    assert without_near_copies(documents([])).count() == 0


def test_missing_and_repeated_ids(documents):
    first, other = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    docs = documents([(1, first), (5, first), (5, other), (5, other), (None, "c d e f g"), (None, "h i j k l"), (9, "h i j k l")])
    kept = sorted((r.doc_id or 0, r.text) for r in without_near_copies(docs).collect())
    assert kept == [(0, "c d e f g"), (0, "h i j k l"), (1, first), (5, other)]
