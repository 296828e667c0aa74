"""Personal data in texts, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. Other terms, such as
a person's name or a customer number, reveal them without having a form of their own. How strongly one
does is estimated from the corpus: the information that a term gives about an address or number
near it (their pointwise mutual information), as a share of all that is needed to single that one out.
Terms above a threshold are personal data too, wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from diaryfuse.llm.components import connected_components
from diaryfuse.llm.hash_filter import HashFilter
from diaryfuse.llm.hashing import hash_each, hash_windows, mix
from diaryfuse.llm.tables import slices, texts, written

#: Kinds of spans, in the order in which those with one start are listed.
KINDS = ("email", "ip", "card", "phone", "term")
#: Characters before and after an address or number in which terms are taken to go with it.
REACH = 500
#: Share of an address's or number's information from which a term discloses it.
DISCLOSURE = 0.9

_LOCAL = "".join(map(chr, range(33, 127)))
_LOCAL = "".join(c for c in _LOCAL if c.isalnum() or c in "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")  # other numbers are stepped over whole
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
#: Lower-cases A-Z and turns the other ASCII characters, but for letters and digits, into spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_SHORTEST_TERM = 3
#: Copies are told by the smallest hashes of their word triples: equal in one of so many sets of three.
_SETS = 4


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of what has the form of an address or number, in order."""
    found, reached = [], 0
    for match in _DOMAIN.finditer(text):
        before = text[max(reached, text.rfind("@", reached, match.start()) + 1):match.start()]
        size = len(before) - len(before.rstrip(_LOCAL))
        if size:
            found.append((match.start() - size, 0, match.end()))
            reached = match.end()
    for match in _IP.finditer(text):
        if match[1] and all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in match[1].split("."))):
            found.append((match.start(), 1, match.end()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = "".join(filter(str.isdigit, match[0]))
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def _terms(text: str) -> np.ndarray:
    """Hashes of the distinct terms of ``text``."""
    return np.unique(hash_each([t for t in text.encode().translate(_PLAIN).split() if len(t) >= _SHORTEST_TERM]))


def _copy_keys(text: str) -> list[int]:
    """Near copies have at least one of these keys in common, other texts hardly ever."""
    words = hash_each(text.encode().translate(_PLAIN).split())
    triples = hash_windows(words, min(3, words.size)) if words.size else words
    if not triples.size:
        return []
    smallest = np.array([mix(triples ^ mix(np.uint64([k]))).min() for k in range(3 * _SETS)], np.uint64).reshape(_SETS, 3)
    return hash_windows(np.append(smallest, np.arange(_SETS, dtype=np.uint64)[:, None], axis=1).ravel(), 4)[::4].view(np.int64).tolist()


def _entity(text: str, kind: int) -> str:
    return f"{kind}:{text.lower() if kind < 2 else ''.join(filter(str.isdigit, text))}"


def _mentions(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """Each text's addresses and numbers, with the terms around them."""
    for batch in slices(batches):
        rows = []
        for text in batch.column("text").to_pylist():
            spans = base_spans(text)
            if not spans:
                continue
            parts, at = [], 0
            for start, _, end in spans:
                parts += [text[at:start], " " * (end - max(at, start))]
                at = max(at, end)
            plain = "".join([*parts, text[at:]])  # as long as the text, without its addresses and numbers
            around: dict[str, list[np.ndarray]] = {}
            for start, kind, end in spans:
                low, high = max(0, start - reach), end + reach
                while low and low < start and plain[low - 1].isalnum() and plain[low].isalnum():
                    low += 1  # no piece of a term at either end
                while end < high < len(plain) and plain[high - 1].isalnum() and plain[high].isalnum():
                    high -= 1
                around.setdefault(_entity(text[start:end], kind), []).append(_terms(plain[low:high]))
            entities = hash_each([e.encode() for e in around]).view(np.int64).tolist()
            doc, keys = int(hash_each([text.encode()]).view(np.int64)[0]), _copy_keys(text)
            rows += [(doc, entity, np.unique(np.concatenate(terms)).view(np.int64).tolist(), keys)
                     for entity, terms in zip(entities, around.values())]
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc", "entity", "terms", "keys"])


def _counted(batches: Iterator[pa.RecordBatch], wanted: HashFilter) -> Iterator[pa.RecordBatch]:
    """In how many texts of a slice each wanted term occurs."""
    dense = wanted.table()
    for batch in slices(batches):
        found = [np.empty(0, np.uint64)]
        for text in batch.column("text").to_pylist() if wanted else []:
            hashes = _terms(text)
            found.append(hashes[HashFilter.held(dense, hashes)])
        terms, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts, pa.int64())], ["term", "texts"])


def disclosing_terms(docs: DataFrame, text_col: str = "text", reach: int = REACH, limit: float = DISCLOSURE) -> DataFrame:
    """Hashes (``term``) of the terms that disclose an address or number that stands within ``reach`` characters of them.

    With ``n`` texts, of which ``e`` have the address or number, ``t`` the term and ``b`` the term near it, the term
    gives ``log(n * b / (e * t))`` of the ``log(n / e)`` that single it out. This counts only if they stand together in
    two texts at least that are no copies of each other: what comes once, or in copies only, is no evidence.
    All texts are counted. Rows of one text and one address are merged before terms are spread out, so the work
    grows with the number of addresses, not with pairs of texts.
    """
    plain = texts(docs.withColumn("_no", F.lit(0)), "_no", text_col).select("text")
    found = written(plain.mapInArrow(partial(_mentions, reach=reach), "doc long, entity long, terms array<long>, keys array<long>"), "mentions")
    entities = found.groupBy("entity").agg(F.count("*").alias("with_entity"), F.min("doc").alias("a"), F.max("doc").alias("b"))
    repeated = written(found.join(entities.where("a < b").select("entity", "with_entity"), "entity").groupBy("entity", "doc").agg(
        F.count("*").alias("copies"), F.first("with_entity").alias("with_entity"), F.first("terms").alias("terms"),
        F.first("keys").alias("keys")), "repeated-mentions")
    keyed = repeated.select("doc", F.explode("keys").alias("key")).distinct()
    hubs = keyed.groupBy("key").agg(F.min("doc").alias("hub"))
    groups = connected_components(keyed.join(hubs, "key").select(F.col("doc").alias("a"), F.col("hub").alias("b")))
    source = F.coalesce("root", "doc")
    total = F.lit(float(plain.count()))

    def discloses(with_term: str) -> Column:
        given = F.log(total * F.col("together") / (F.col("with_entity") * F.col(with_term)))
        return (F.col("with_entity") < total) & (given >= limit * F.log(total / F.col("with_entity")))

    # A term is in at least as many texts as have it near some address: enough to rule out common words at once.
    near = found.select("doc", F.explode("terms").alias("term")).distinct().groupBy("term").agg(F.count("*").alias("at_least"))
    pairs = written(repeated.join(groups, F.col("doc") == F.col("node"), "left").select(
        "entity", "with_entity", "copies", source.alias("source"), F.explode("terms").alias("term")).groupBy("entity", "term").agg(
        F.sum("copies").alias("together"), F.first("with_entity").alias("with_entity"),
        F.min("source").alias("a"), F.max("source").alias("b")).where("a < b").join(near, "term").where(discloses("at_least")), "entity-terms")
    counts = plain.mapInArrow(partial(_counted, wanted=HashFilter(pairs, "term")), "term long, texts long").groupBy("term").agg(F.sum("texts").alias("with_term"))
    return written(pairs.join(counts, "term").where(discloses("with_term")).select("term").distinct(), "disclosing-terms")


_SPAN = "struct<start: long, kind: int, end: long>"


def _spans(batches: Iterator[pa.RecordBatch], disclosing: HashFilter, keep_text: bool) -> Iterator[pa.RecordBatch]:
    dense = disclosing.table()
    for batch in slices(batches):
        base, terms = [], []
        for text in batch.column("text").to_pylist():
            spans, hits = base_spans(text), []
            if disclosing:
                hashes = _terms(text)
                if HashFilter.held(dense, hashes).any():
                    at = [m.span() for m in _TERM.finditer(text)]
                    hashes = hash_each([text[a:b].encode().translate(_PLAIN) for a, b in at])
                    hits = [{"term": int(h), "start": a, "end": b} for (a, b), h, held in zip(
                        at, hashes.view(np.int64), HashFilter.held(dense, hashes)) if held and not any(s < b and a < e for s, _, e in spans)]
            base.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
            terms.append(hits)
        whole = [pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]),
                 pa.struct([("term", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])]
        text = batch.column("text") if keep_text else pa.nulls(batch.num_rows, pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("id"), text, *(pa.array(c, pa.list_(k)) for c, k in zip((base, terms), whole))],
            ["row", "doc_id", "text", "spans", "terms"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH,
                       limit: float = DISCLOSURE, keep_text: bool = False) -> DataFrame:
    """All personal data of each text: ``doc_id``, ``text`` (null unless ``keep_text``) and ``spans``.

    A span has ``start``, ``kind`` (its place in ``KINDS``) and ``end``, in code points, end exclusive; spans ascend by
    start, then kind. Spans of different kinds may overlap, but for terms, which leave addresses and numbers alone. A null text
    has no spans; every row comes back, also those with null or repeated ids. Other columns are ignored.
    """
    terms = disclosing_terms(docs, text_col, reach, limit)
    rows = texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    found = written(rows.mapInArrow(partial(_spans, disclosing=HashFilter(terms, "term"), keep_text=keep_text),
                                    f"row long, doc_id long, text string, spans array<{_SPAN}>, terms array<struct<term: long, start: long, end: long>>"), "personal-data")
    hits = found.where("size(terms) > 0").select("row", F.inline("terms")).join(terms, "term", "left_semi")
    extra = hits.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")).alias("more"))
    # Only texts with a possible term are joined.
    revealing = found.where("size(terms) > 0").join(extra, "row", "left").select(
        "doc_id", "text", F.array_sort(F.concat("spans", F.coalesce("more", F.expr(f"cast(array() as array<{_SPAN}>)")))).alias("spans"))
    return found.where("size(terms) = 0").select("doc_id", "text", "spans").union(revealing)


def _sanitise(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] < at:  # overlaps one that is gone
            at = max(at, span["end"])
            continue
        own = text[span["start"]:span["end"]]
        general = own[0] + "0" * (len(own) - 1) if KINDS[span["kind"]] == "term" and own.isdecimal() else f"[{KINDS[span['kind']]}]"
        parts += [text[at:span["start"]], general]
        at = span["end"]
    return "".join([*parts, text[at:]])


def sanitised() -> Column:
    """The column ``text`` of :func:`find_personal_data` without its ``spans``: a number that discloses is generalised to its size,
    anything else gives way to the name of its kind."""

    @F.pandas_udf("string")
    def apply(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _sanitise(t, s) for t, s in zip(text, spans)], dtype=object)

    return apply("text", "spans")
