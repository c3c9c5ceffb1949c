"""Audit of how the sources of a language differ in their use of words.

Each task folds whole documents into stripes: a term's number of documents and its count
in every source. Stripes merge by term, and each merged stripe adds its part to the
divergence of all pairs of sources, so no source's vocabulary is ever held in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.llm.folding import folded, word_strings
from spendgrid.llm.storage import stored
from spendgrid.llm.words import word_groups

#: ASCII letters, and every character outside ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[0x80:] = True
for _first, _last in ("az", "AZ"):
    LETTERS[ord(_first):ord(_last) + 1] = True

#: Terms in fewer documents of a language are left out.
MIN_DOCS = 30
#: Telling terms listed for each source.
TOP_TERMS = 50
#: Shares are whole numbers of this unit.
UNITS = 1_000_000_000
#: Added to every count, so that a term that a source never uses has a share.
PRIOR = 5
#: Terms times sources that a task compares at once, about.
CELLS = 1 << 20

_STRIPE = "lang string, term string, docs bigint, counts array<struct<source:string,n:bigint>>"
_PARTS = "lang string, source string, part string, item string, value bigint"


def _counts(batch: pa.RecordBatch):
    """Tables of ``lang``, ``term``, ``source``, ``n`` and ``docs`` for groups of whole texts."""
    for at, to, words in word_groups(batch.column("text"), LETTERS):
        if not len(words.starts):
            continue
        terms = word_strings(words, LETTERS).dictionary_encode()
        size = len(terms.dictionary)
        labels = pa.table(batch.slice(at, to - at).select(["lang", "source"]))
        labels = labels.append_column("row", pa.array(np.arange(to - at)))
        # Texts of one language and source get one number.
        groups = labels.group_by(["lang", "source"], use_threads=False).aggregate([("row", "list")])
        group = np.zeros(to - at, dtype=np.int64)
        rows = groups.column("row_list").combine_chunks()
        group[rows.flatten().to_numpy()] = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
        text = np.repeat(np.arange(to - at), words.counts())
        in_text, n = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
        keys, place = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
        labels = groups.select(["lang", "source"]).take(pa.array(keys // size))
        yield pa.table({"lang": labels.column("lang"), "term": terms.dictionary.take(pa.array(keys % size)), "source": labels.column("source"),
                        "n": pa.array(np.bincount(place, n).astype(np.int64)), "docs": pa.array(np.bincount(place))})


def _stripes(batches):
    for table in folded((t for batch in batches for t in _counts(batch)), ["lang", "term", "source"]):
        counts = pa.StructArray.from_arrays([table.column(c).combine_chunks() for c in ("source", "n")], ["source", "n"])
        rows = table.select(["lang", "term", "docs"]).append_column("at", pa.array(np.arange(table.num_rows)))
        stripes = rows.group_by(["lang", "term"], use_threads=False).aggregate([("docs", "sum"), ("at", "list")])
        at = stripes.column("at_list").combine_chunks()
        lists = pa.ListArray.from_arrays(at.offsets, counts.take(at.values))
        yield from pa.table({"lang": stripes.column("lang"), "term": stripes.column("term"), "docs": stripes.column("docs_sum"), "counts": lists}).to_batches()


def term_stripes(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang``, ``term``, ``docs`` and ``counts`` (of each source) of the terms in at least ``min_docs`` documents of a language."""
    stripes = docs.select("text", "lang", "source").mapInArrow(_stripes, _STRIPE).repartition("lang", "term")
    counts = stripes.select("lang", "term", "docs", F.posexplode("counts").alias("pos", "c")).groupBy("lang", "term", "c.source").agg(
        F.sum("c.n").alias("n"), F.sum(F.when(F.col("pos") == 0, F.col("docs")).otherwise(0)).alias("docs"))
    merged = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return merged.where(F.col("docs") >= min_docs)


def shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + floor(UNITS * counts / whole)`` in whole numbers; ``counts`` is at most ``whole``, below 2 ** 53."""
    out, left = np.zeros(np.broadcast_shapes(counts.shape, whole.shape), dtype=np.int64), counts
    for _ in range(3):  # three decimal digits at a time
        left = left * 1000
        out, left = out * 1000 + left // whole, left % whole
    return out + 1


def _divergences(top: int):
    def compare(batches):
        for batch in batches:
            for lang, n_terms, sources, terms in zip(*(batch.column(c) for c in ("lang", "n_terms", "sources", "terms"))):
                names, sizes = (sources.values.field(k) for k in (0, 1))
                sizes, prior = sizes.to_numpy(), PRIOR * n_terms.as_py()
                rows = terms.values
                if rows is None or not len(rows):
                    items, counts = pa.array([], pa.string()), np.zeros((len(names), 0), dtype=np.int64)
                else:
                    items, lists = rows.field(0), rows.field(1)
                    counts = np.zeros((len(names), len(items)), dtype=np.int64)
                    cells = lists.flatten()
                    counts[pc.index_in(cells.field(0), names).to_numpy(), np.repeat(np.arange(len(items)), lists.value_lengths().to_numpy())] = cells.field(1).to_numpy()
                own = shares(counts + PRIOR, sizes[:, None] + prior)
                whole = shares(counts.sum(axis=0) + PRIOR, sizes.sum() + prior)
                for k, name in enumerate(names):
                    others = np.delete(np.arange(len(names)), k)
                    excess = own[k] - whole
                    telling = np.flatnonzero((counts[k] > 0) & (excess > 0))
                    telling = telling[np.argsort(-excess[telling], kind="stable")[:top]]  # items are in order, so ties are too
                    value = np.concatenate([np.abs(own[others] - own[k]).sum(axis=1), excess[telling]]).astype(np.int64)
                    item = pa.concat_arrays([names.take(pa.array(others)), items.take(pa.array(telling))])
                    same = [pa.array([x.as_py()] * len(value), pa.string()) for x in (lang, name)]
                    part = pa.array(["pair"] * len(others) + ["term"] * len(telling), pa.string())
                    yield pa.RecordBatch.from_arrays([*same, part, item, pa.array(value)], ["lang", "source", "part", "item", "value"])

    return compare


def source_divergences(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source's words are from those of every other source of its language, and its telling terms.

    Terms are runs of ASCII letters and characters outside ASCII, A-Z lower-cased, that
    occur in at least ``min_docs`` documents of the language. A term's share in a source is
    ``1 + floor(UNITS * (n + PRIOR) / (N + PRIOR * V))``, for ``n`` of the source's ``N``
    occurrences of all ``V`` terms. Columns: ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank`` (greatest value first, then ``item`` in byte order).

    - ``part`` 'pair': ``item`` is each other source, ``value`` the sum over all terms of how much the shares differ.
    - ``part`` 'term': ``item`` is one of the ``top`` terms whose share most exceeds that of the whole language.

    Null texts, languages and sources count as empty ones. A source without terms is
    compared like any other; a language without terms gives pairs of value 0, and one
    with a single source no pairs. Repeated rows count as often as they occur.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    stripes = stored(term_stripes(docs, min_docs), "stripes")
    used = stripes.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("size"))
    sources = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", F.coalesce("size", F.lit(0)).alias("size")))).alias("sources"))
    languages = stored(sources.join(stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")), "lang", "left").select(
        "lang", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), "sources"), "languages")
    cells = languages.agg(F.max(F.col("n_terms") * F.size("sources"))).first()[0] or 0
    share = F.pmod(F.xxhash64("term"), F.lit(1 + cells // CELLS))
    terms = stripes.groupBy("lang", share.alias("share")).agg(F.sort_array(F.collect_list(F.struct("term", "counts"))).alias("terms"))
    compared = languages.join(terms, "lang", "left").select("lang", "n_terms", "sources", "terms").mapInArrow(_divergences(top), _PARTS)
    ranked = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


#: The same for a table ``documents`` in DuckDB.
SOURCE_DIVERGENCES_SQL = """
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (
  SELECT doc, lang, source, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM docs)),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
vocabulary AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
used AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(u.n, 0) AS n,
    1 + (1000000000::HUGEINT * (coalesce(u.n, 0) + 5)) // (sum(coalesce(u.n, 0)) OVER (PARTITION BY g.lang, g.source) + 5 * v) AS p
  FROM groups g JOIN kept k USING (lang) JOIN vocabulary USING (lang)
  LEFT JOIN used u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term),
whole AS (
  SELECT lang, term, 1 + (1000000000::HUGEINT * (sum(n) + 5)) // (sum(sum(n)) OVER (PARTITION BY lang) + 5 * any_value(v)) AS q
  FROM shares JOIN vocabulary USING (lang) GROUP BY lang, term),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(any_value(d.value), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT s.lang, s.source, t.source AS item, sum(abs(s.p - t.p)) AS value
             FROM shares s JOIN shares t ON s.lang = t.lang AND s.term = t.term AND s.source <> t.source GROUP BY ALL) d
    ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INT) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
WHERE part = 'pair' OR rank <= 50
"""
