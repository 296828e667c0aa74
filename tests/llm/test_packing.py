import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from diaryfuse.llm import jobs
from diaryfuse.llm.encoding import Encoder, definition
from diaryfuse.llm.packing import differencing, pack_documents, plan


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_cached_encoding_equals_the_tokenizer(spark, data_root, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    texts = ["", " ", "  a b", "a  b", "a \n b", "a\n", "a ", "don't 's x", "́a ́b", "é É ß", "a b", "<|endoftext|> x <|endoftext|>",
             " \t\n", "İ Σ ς ΑΣ b", "a\x1c b", "１２ ３", "x a.. a,, b. é, ǅ ŉ x", "日本 語 한국 각"]
    texts += [r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    encode = Encoder(definition(tokenizer)).ids
    for text in texts:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_differencing_balances_windows():
    draw = random.Random(0)
    sizes = [draw.randint(1, 4095) for _ in range(500)]
    windows = differencing(sizes, 250)
    assert sorted(i for w in windows for i in w) == list(range(500))
    sums = [sum(sizes[i] for i in w) for w in differencing(sizes, 60)]
    assert max(sums) - min(sums) < 0.01 * max(sums)


@pytest.mark.parametrize("ends", [[], [1], [4096 - 1] * 3, [2500] * 7, [4095] * 900, [3000] * 90, [1] * 9, [5, 4000, 4000, 4000, 87]])
def test_plan_places_every_token_once(ends):
    sequences, _ = plan(ends)
    covered = defaultdict(list)
    for pieces in sequences:
        assert 0 < sum(length for *_, length in pieces) <= 4096
        for item, start, length in pieces:
            covered[item] += range(start, start + length)
    assert {i: sorted(c) for i, c in covered.items()} == {i: list(range(n)) for i, n in enumerate(ends) if n}


def test_more_windows_where_items_cannot_be_balanced():
    sequences, windows = plan([3000] * 4)
    assert windows >= 3 and all(sum(length for *_, length in s) <= 4096 for s in sequences)


@pytest.mark.parametrize("sizes", [(1, 4095), (2049, 2200), (900, 1100)])
def test_balanced_windows_are_filled_and_never_trimmed(sizes):
    draw = random.Random(1)
    ends = [draw.randint(*sizes) for _ in range(512)]
    sequences, windows = plan(ends)
    pieces = [piece for sequence in sequences for piece in sequence]
    cut = {item for item, _, length in pieces if length < ends[item]}
    full = sum(ends) // 4096
    # Only documents of the windows that were given up are cut, and those that filled the powers of two.
    assert len(cut) <= (windows - full) * -(-512 // windows) * 1.5 + 4
    lengths = [sum(length for *_, length in sequence) for sequence in sequences]
    assert max(lengths) <= 4096 and sum(4096 - n for n in lengths if n & n - 1) < 64


def check_pieces(rows, ids_of):
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[r.doc_id].append(r), sequences[r.sequence_id].append(r)
    assert set(whole) == set(ids_of)
    for doc, pieces in whole.items():
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            part = np.array(ids_of[doc][at:at + r.length], "<u4")
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids_of[doc]), zlib.crc32(part.tobytes()))
            at += r.length
        assert at == len(ids_of[doc])
    padding = 0
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
        padding += 4096 - at if at & at - 1 else 0
        assert pieces[0].padding == (4096 - at if at & at - 1 else 0)
    return padding


def test_whole_table(spark, data_root):
    table = f"{data_root}/sf0.01"
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{table}/documents.parquet").collect()}
    ids = {i: [*plain.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    rows = jobs.pack_documents(spark, table).collect()
    assert check_pieces(rows, ids) < 0.001 * sum(map(len, ids.values()))


def test_odd_documents(docs_of):
    path = definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(docs_of([(1, None), (2, ""), (3, "word " * 9000), (None, "a")]), path).collect()
    check_pieces(rows, {1: [2], 2: [2], None: [*Encoder(path).ids("a").tolist(), 2], 3: [*Encoder(path).ids("word " * 9000).tolist(), 2]})
    assert pack_documents(docs_of([]), path).count() == 0
