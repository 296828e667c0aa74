import random
import re

from diaryfuse.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages


def expected(rows, window=20):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, found = set(), {}
    for doc in sorted(texts):
        words, gone = texts[doc], set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at:at + window])
            if run in seen:
                gone.update(range(at, at + window))
            seen.add(run)
        found[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return found


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in df.collect()}


def test_every_shift_has_a_common_anchor():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_passages_at_all_shifts(docs_of):
    draw = random.Random(3)
    fresh = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    passages = [fresh(n) for n in (19, 20, 21, 60)]
    rows = [(i, " ".join(fresh(draw.randint(0, 30)) + draw.choice(passages) + fresh(draw.randint(0, 30)))) for i in range(0, 400, 3)]
    rows += [(1, None), (2, ""), (4, "a " * 100), (5, "\t\n"), (7, "a b " * 40), (8, rows[0][1]), (10, "é x " * 21)]
    assert result(remove_repeated_passages(docs_of(rows))) == expected(rows)


def test_more_text_makes_more_parts(docs_of):
    draw = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(i, f"{' '.join(str(draw.random()) for _ in range(20))} {passage}") for i in range(60)]
    found = remove_repeated_passages(docs_of(rows), part_bytes=1000)
    assert found.rdd.getNumPartitions() > sum(len(text) for _, text in rows) / 1000
    assert result(found) == expected(rows)


def test_whole_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumnRenamed("source", "part")
    found = result(remove_repeated_passages(docs))
    assert found == expected([(r.doc_id, r.text) for r in docs.collect()])
    assert sum(r[1] for r in found.values()) > 0


def test_rows_repeated_with_their_id_and_an_empty_table(docs_of):
    text = " ".join(map(str, range(30)))
    rows = remove_repeated_passages(docs_of([(1, text), (1, text), (None, text)])).collect()
    assert [(r.doc_id, r.n_removed) for r in rows] == [(1, 0), (1, 0)]
    assert remove_repeated_passages(docs_of([])).count() == 0
