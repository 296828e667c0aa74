import io
import os
import random
import zlib
from string import punctuation

import numpy as np
import pytest
from tokenizers import Tokenizer

from diaryfuse.llm import jobs, token_files
from diaryfuse.llm.encoding import definition, encoder


class Stream(io.BytesIO):
    """A file in memory that counts what is read."""

    size_read = 0

    def size(self):
        return len(self.getvalue())

    def read(self, n=-1):
        self.size_read += n
        return super().read(n)

    def close(self):
        pass


def test_only_wanted_frames_are_read(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_IDS", 1000)
    stream, docs = Stream(), {i: np.random.default_rng(i).integers(0, 50_000, 300 * (i % 5)) for i in range(40)}
    writer = token_files.TokenFileWriter(stream)
    for doc, ids in docs.items():
        writer.add(doc, ids)
    writer.close()
    found = {doc: (start, ids.tolist()) for doc, start, ids in token_files.read_documents(stream)}
    starts = np.cumsum([0, *(d.size for d in docs.values())])
    assert found == {i: (starts[i], ids.tolist()) for i, ids in docs.items()}
    stream.size_read = 0
    assert [d for d, *_ in token_files.read_documents(stream, {17, 18})] == [17, 18]
    assert stream.size_read < stream.size() / 4
    damaged = bytearray(stream.getvalue())
    with pytest.raises(ValueError):
        list(token_files.read_documents(Stream(damaged[:-5])))


def test_round_trip_of_the_whole_table(spark, data_root):
    table = f"{data_root}/sf0.01"
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = {r.doc_id: r for r in jobs.write_token_files(spark, table).collect()}
    start = 0
    for doc in spark.read.parquet(f"{table}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*plain.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(rows.pop(doc.doc_id)) == (doc.doc_id, start, ids.size, zlib.crc32(ids.tobytes()))
        start += ids.size
    assert not rows


def test_odd_documents(spark, docs_of, scratch):
    path = definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files = token_files.write_token_files(docs_of([(5, "a"), (2, None), (2, None), (None, "x"), (-1, "")]), path, f"file://{scratch}/a")
    found = token_files.read_token_files(spark, files).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(-1, 0, 1), (2, 1, 1), (2, 2, 1), (5, 3, 2)]
    assert [r.doc_id for r in token_files.read_token_files(spark, files, {5}).collect()] == [5]
    none = token_files.write_token_files(docs_of([]), path, f"file://{scratch}/b")
    assert token_files.read_token_files(spark, none).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_with_marks_are_encoded_as_in_their_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, draw = Tokenizer.from_file(path), random.Random(5)
    plain.encode_special_tokens = True
    text_of_file = definition(path)
    word = lambda: "".join(draw.choice("abstdlvZé'ß19\u0301" + punctuation) for _ in range(draw.randint(1, 7)))
    for text in [" ".join(word() for _ in range(20)) for _ in range(2000)]:
        assert encoder(text_of_file).ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids
