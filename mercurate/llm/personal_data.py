"""Find and remove personal data, and the words that give it away.

Addresses, IP numbers, card numbers and phone numbers are found by their form.
A text can still reveal such an entity after its removal, by terms that are in
its texts again and again and rarely elsewhere, or that are part of an e-mail
address. How much a term discloses is the pointwise mutual information of term
and entity, as a share of the entity's own information content, estimated from
the documents of the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurate.llm.common import ORDERS, fresh_name, sketch, text_function, text_key, written

KINDS = ("email", "ip", "card", "phone", "term")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only; later digits cannot match if that fails.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")

_SPAN = "struct<kind:string,start:int,end:int>"
_FOUND = f"struct<spans:array<{_SPAN}>,entities:array<struct<entity:string,names:array<string>>>,terms:array<struct<term:string,start:int,end:int>>,sketch:array<bigint>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in a text, in order, as code points."""
    found = [(start, end, "email") for start, end in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), "card"))
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def _scan(texts: list) -> list[dict]:
    """Each text's personal data; for texts with any, also the distinct entities, all terms and a sketch."""
    found, numbers = [], {}
    for text in texts:
        spans = find_entities(text or "")
        entities, terms = {}, []
        for start, end, kind in spans:
            form = text[start:end].lower()
            entity = form if kind in ("email", "ip") else "".join(_DIGIT.findall(form))
            entities[entity] = sorted(set(_TERM.findall(form.split("@")[0]))) if kind == "email" else []
        if spans:
            after = 0
            for m in _TERM.finditer(text):
                while after < len(spans) and spans[after][1] <= m.start():
                    after += 1
                if after == len(spans) or m.end() <= spans[after][0]:
                    terms.append({"term": m[0].lower(), "start": m.start(), "end": m.end()})
        found.append({"spans": [{"kind": k, "start": s, "end": e} for s, e, k in spans], "entities": [{"entity": e, "names": n} for e, n in entities.items()],
                      "terms": terms, "sketch": sketch(text.split(), numbers).tolist() if spans else []})
    return found


def _document_counts(documents: DataFrame, text_col: str) -> DataFrame:
    """How many documents have each term, as partial counts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(set(_TERM.findall((text.as_py() or "").lower())))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "documents"])

    return documents.select(F.col(text_col).alias("text")).mapInArrow(count, "term string, documents long")


def find_personal_data(documents: DataFrame, max_disclosure: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``text_hash`` and ``spans`` (kind, start, end), in order.

    Kinds are ``email``, ``ip``, ``card``, ``phone`` and ``term``: a word that
    discloses more than ``max_disclosure`` of an entity's information, wherever
    it stands in the entity's texts. That a term comes with an entity is known
    from two texts that are no near copies, or from the address itself. Starts
    and ends are code points. Null and empty texts have no spans; repeated rows
    each get a row.
    """
    scan = text_function(lambda: _scan, _FOUND)
    rows = written(documents.select(*text_key(id_col, text_col), scan(F.col(text_col)).alias("found")).select("id", "text_hash", "found.*"), "entities")
    holders = rows.where(F.size("entities") > 0).select("id", "text_hash", "terms", "sketch", F.explode("entities").alias("e")).select("*", "e.*").drop("e")
    firsts = holders.select("entity", "text_hash", F.posexplode("sketch").alias("order", "first")).groupBy("entity", "order", "first").agg(F.min("text_hash").alias("text_hash"))
    own = firsts.groupBy("entity", "text_hash").count().where(F.col("count") * 2 > len(ORDERS)).select("entity", "text_hash", F.lit(True).alias("own"))
    own = written(own, "own_texts")
    again = own.groupBy("entity").count().where("count > 1").select("entity", F.lit(True).alias("again"))
    occurs = written(holders.groupBy("entity").agg(F.count("*").alias("occurs")).join(again, "entity", "left"), "occurs")
    distinct = F.array_distinct("terms.term")
    pairs = holders.join(occurs, "entity").join(own, ["entity", "text_hash"], "left").select(
        "entity", "occurs", "names", F.when(F.col("own"), F.col("text_hash")).alias("own"),
        F.explode(F.when(F.col("again"), distinct).otherwise(F.array_intersect(distinct, "names"))).alias("term"))
    together = written(pairs.groupBy("entity", "term", "occurs").agg(
        F.count("*").alias("together"), F.min("own").alias("least"), F.max("own").alias("largest"), F.max(F.array_contains("names", F.col("term"))).alias("named")).where(
        F.col("named") | (F.col("least") < F.col("largest"))).select("entity", "term", "occurs", "together"), "together")
    if together.isEmpty():
        return rows.select("id", "text_hash", "spans")
    total = rows.count()
    spread = _document_counts(documents, text_col).groupBy("term").agg(F.sum("documents").alias("documents"))
    shared = F.log2(F.col("together") / F.col("occurs") * total / F.col("documents"))
    content = F.log2(F.lit(float(total)) / F.col("occurs"))
    telling = written(together.join(spread, "term").where(shared > max_disclosure * content).groupBy("entity").agg(F.collect_list("term").alias("telling")), "telling")
    marked = F.filter("terms", lambda t: F.array_contains("telling", t["term"]))
    terms = holders.join(telling, "entity").select(F.struct("id", "text_hash").alias("key"), F.explode(marked).alias("t")).groupBy("key").agg(
        F.collect_set(F.struct(F.lit("term").alias("kind"), F.col("t.start").alias("start"), F.col("t.end").alias("end"))).alias("found"))
    terms = written(terms, "term_spans")
    place = F.array(*map(F.lit, KINDS))
    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.array_position(place, s["kind"]), s.alias("span"))))
    both = rows.withColumn("key", F.struct("id", "text_hash")).join(terms, "key", "left").withColumn(
        "spans", F.concat("spans", F.coalesce("found", F.array().cast(f"array<{_SPAN}>"))))
    return both.select("id", "text_hash", F.transform(ordered, lambda s: s["span"]).alias("spans"))


def _sanitise(rows: list) -> list:
    """Texts with each span replaced by what kind of thing it was; overlapping spans count as the first."""
    done = []
    for text, spans in rows:
        kept, at = [], 0
        for span in spans or ():
            if span["start"] >= at:
                kept += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
            at = max(at, span["end"])
        done.append("".join([*kept, text[at:]]) if kept else text)
    return done


def remove_personal_data(documents: DataFrame, max_disclosure: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents and columns, with personal data and disclosing terms in texts generalised to their kind."""
    key, name = fresh_name(documents, "document_key"), fresh_name(documents, "personal_spans")
    found = find_personal_data(documents, max_disclosure, id_col, text_col).where(F.size("spans") > 0)
    found = written(found.select(F.struct("id", "text_hash").alias(key), F.col("spans").alias(name)).dropDuplicates([key]), "spans")
    joined = documents.withColumn(key, F.struct(*text_key(id_col, text_col))).join(found, key, "left")
    clean = text_function(lambda: _sanitise, "string")
    return joined.withColumn(text_col, clean(F.col(text_col), F.col(name))).select(documents.columns)
