"""Line dedup against a plain search of all earlier text. All texts are made up."""

import random

import pytest

from diaryfuse.llm.line_dedup import remove_repeated_lines

LEAST = 16


def passages(lines):
    """All stretches of two or more lines with enough words, and no more than a few lines."""
    filled = [i for i, line in enumerate(lines) if line.strip()]
    for k, first in enumerate(filled):
        words = len(lines[first].split())
        for last in filled[k + 1:]:
            words += len(lines[last].split())
            if words >= LEAST:
                yield first, last
            if words - len(lines[first].split()) >= 6 * LEAST:
                break


def check(given, found):
    """What goes came before in a passage, and what came before in a passage of long lines goes."""
    assert set(found) == set(given)
    seen = {}
    for doc in sorted(given):
        lines = given[doc].split("\n")
        before, must = set(), set()
        for first, last in passages(lines):
            at = seen.setdefault("\n".join(lines[first:last + 1]), (doc, first))
            if at != (doc, first):
                before.update(range(first, last + 1))
                if last == first + 1 or not "".join(lines[first + 1:last]).strip():
                    must.update(range(first, last + 1))
        kept, reached = found[doc].split("\n") if found[doc] or lines == [""] else [], {0}
        for i, line in enumerate(lines):  # how many lines of the result can have come from the lines up to here
            reached = {n for n in reached if i in before} | {n + 1 for n in reached if i not in must and n < len(kept) and kept[n] == line}
            assert reached, (doc, i, line)
        assert len(kept) in reached, doc


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect() if r.text is not None and r.doc_id is not None}


def test_passages_of_long_lines_go_whole_inside_other_text(docs_of):
    draw, rows, own = random.Random(3), [], {}
    for size in (2, 3, 4):
        for number in range(40):
            passage = [" ".join(f"word{draw.randrange(10 ** 6)}" for _ in range(9)) for _ in range(size)]
            for copy in range(2):
                doc = len(rows) + 1
                own[doc] = "\n".join([f"before {doc}", *passage * (copy == 0), f"after {doc}"])
                rows.append((doc, "\n".join([f"before {doc}", *passage, f"after {doc}"])))
    assert texts_of(remove_repeated_lines(docs_of(rows))) == own


def test_code_dialogue_and_lists_stay(docs_of):
    rows = [(1, "int one() {\n  if (a) {\n    return 1;\n  }\n}"), (2, "int two() {\n  if (b) {\n    return 2;\n  }\n}"),
            (3, "Are you there?\nYes.\nNo."), (4, "Is it late?\nYes.\nNo."), (5, "- milk\n- eggs\n- tea"), (6, "- eggs\n- tea\n- salt")]
    assert texts_of(remove_repeated_lines(docs_of(rows))) == dict(rows)


def test_short_lines_go_in_a_long_passage(docs_of):
    passage = "\n".join(f"term {i}" for i in range(60))
    found = texts_of(remove_repeated_lines(docs_of([(1, f"a\n{passage}\nb"), (2, f"c\n{passage}\nd")])))
    assert found[1] == f"a\n{passage}\nb"
    assert found[2].startswith("c\n") and found[2].endswith("\nd") and len(found[2].split("\n")) < 12


def test_a_line_repeated_in_a_row_stays_once(docs_of):
    assert texts_of(remove_repeated_lines(docs_of([(1, "\n".join(["same"] * 90))]))) == {1: "same"}


def test_odd_rows(docs_of):
    passage = "\n".join(f"boiler plate number {i}" for i in range(30))
    rows = [(8, f"own eight\n{passage}\nend"), (2, f"{passage}\n{passage}"), (3, None), (4, ""), (None, passage), (7, "single"), (9, "\n\n \n")]
    found = remove_repeated_lines(docs_of(rows).withColumnRenamed("source", "_repeated_chunks"), length_col="n_chars").collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in rows)
    texts = {r.doc_id: r.text for r in found}
    assert texts[None] == passage and texts[3] is None and texts[4] == "" and texts[9] == "\n\n \n"
    assert texts[2].startswith(passage) and texts[8].startswith("own eight\n") and len(texts[8]) < 150
    assert all(r.n_chars == len(r.text) for r in found if r.text is not None)
    assert remove_repeated_lines(docs_of([])).count() == 0


def test_rows_repeated_with_their_id_keep_their_text(docs_of):
    text = "\n".join(f"line {i}" for i in range(20))
    assert [r.text for r in remove_repeated_lines(docs_of([(1, text), (1, text)])).collect()] == [text, text]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    docs = docs.where("doc_id is not null and text is not null").dropDuplicates(["doc_id"])
    found = remove_repeated_lines(docs)
    assert found.columns == docs.columns
    check(texts_of(docs), texts_of(found))
