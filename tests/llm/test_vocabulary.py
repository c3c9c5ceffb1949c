"""Source divergences, spelling variants and language identification against plain versions, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from spendgrid.llm import divergence, folding, language_id, spelling
from tests.oracle import assert_same

DOCS = "doc_id bigint, text string, lang string, source string, term string, n bigint"


def write_documents(spark, path, rows):
    """A data folder with the documents (text, lang, source), and columns that clash with results."""
    table = spark.createDataFrame([(k, *r, "x", 7) for k, r in enumerate(rows)], DOCS)
    table.repartition(3).write.parquet(f"{path}/documents")
    table.coalesce(1).toPandas().to_parquet(f"{path}/documents.parquet")
    return spark.read.parquet(f"{path}/documents")


def test_folding_sums_everything_whatever_is_held():
    rng = random.Random(1)
    tables = [pa.table({"k": [rng.choice("abcdefgh") for _ in range(9)], "n": list(range(9))}) for _ in range(30)]
    want = Counter()
    for t in tables:
        for k, n in zip(*t.to_pydict().values()):
            want[k] += n
    for held in (3, 1000):
        got, most = Counter(), 0
        for t in folding.folded(tables, ["k"], held):
            most = max(most, t.num_rows)
            for k, n in zip(*t.to_pydict().values()):
                got[k] += n
        assert got == want and most <= 2 * held + 9
    assert list(folding.folded([], ["k"])) == []


def test_shares_are_exact_for_large_counts():
    rng = random.Random(2)
    pairs = [(rng.randrange(1, 1 << 52), (1 << 52) + rng.randrange(1 << 52)) for _ in range(200)] + [(5, 5), (1, 3), (2, 3)]
    counts, whole = (np.array(x) for x in zip(*pairs))
    assert divergence.shares(counts, whole).tolist() == [1 + 10**9 * a // b for a, b in pairs]


@pytest.mark.parametrize("cells", [divergence.CELLS, 8])
def test_source_divergences_equal_sql(spark, tmp_path, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)  # few terms at once, so that parts are added up
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "kmnpé" for b in ("a", "O", "ü", "日")]
    rows = []
    for k in range(400):
        source = rng.choice(["hot", "hot", "b", "c", None, "é"])
        text = " ".join(rng.choice(words[: 8 if source == "hot" else 20]) for _ in range(rng.randrange(12)))
        rows.append((text, rng.choice(["en", "en", "fr", None]), source))
    rows += [(None, "en", "silent"), ("", "en", "b"), ("1 2 3", "xx", "s"), ("rare words", "xx", "t"), ("alone", "yy", "s"), ("no " * 5000, "en", "b")]
    rows += rows[:50]
    assert assert_same(divergence.source_divergences(write_documents(spark, tmp_path, rows)), divergence.SOURCE_DIVERGENCES_SQL, str(tmp_path)) > 60


def test_top_terms_break_ties_in_byte_order(spark):
    rows = [(k, "zeta alpha éta beta" if k % 2 else "other", "en", "ab"[k % 2], "x", 7) for k in range(80)]
    got = divergence.source_divergences(spark.createDataFrame(rows, DOCS), top=3).where("part = 'term' and source = 'b'").orderBy("rank").collect()
    assert [r["item"] for r in got] == ["alpha", "beta", "zeta"] and len({r["value"] for r in got}) == 1


def variants(texts):
    """The plain version of spelling.group_variants: compare every two words."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for x in texts for w in re.findall("[A-Za-zÀ-ÿ]+", x or ""))
    n = {w: k for w, k in n.items() if k >= 3 and len(w) >= 5}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    close = {w: [x for x in n if near(w, x)] for w in n}
    best = {w: min(c, key=lambda x: (-n[x], x), default=None) for w, c in close.items()}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n}


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeénÿ×") for _ in range(rng.randrange(4, 9))) for _ in range(150)]
    words += ["chain", "chaine", "chained", "chaineds"]  # each twice as frequent as the one before
    texts = [" ".join(w for w in rng.choices(words, k=40)) for _ in range(60)]
    texts += ["chain " * 3, "Chaine," * 30, "CHAINED " * 90, "chaineds-" * 400, None, "", "кот 日本 a1b2", "A" * 70_000 + " " + "b" * 50, "zzzzz zzzzz", "ŁabcdeŁ" * 4]
    rows = [(k, t, None, None, "x", 7) for k, t in enumerate(texts)]
    got = {tuple(r) for r in spelling.group_variants(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    want = variants(texts)
    assert got == want and any(r[1] != r[2] for r in want if r[1])
    assert spelling.group_variants(spark.createDataFrame([], DOCS)).count() == 0


def test_near_words_share_a_signature():
    rng = random.Random(5)
    for _ in range(300):
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(5, 12)))
        k = rng.randrange(len(word))
        for other in (word[:k] + "x" + word[k + 1:], word[:k] + "b" + word[k:], word + "a"):
            at, keys = spelling.signatures([word, other])
            assert set(keys[at == 0]) & set(keys[at == 1])


def plain_phrases(sample: bytes, text: bytes) -> int:
    found = 0
    for piece in (text[k:k + language_id.PIECE_BYTES] for k in range(0, len(text), language_id.PIECE_BYTES)):
        while piece:
            n = 1
            while n < len(piece) and piece[:n + 1] in sample:
                n += 1
            piece, found = piece[n:], found + 1
    return found


def test_phrases_equal_a_plain_search():
    rng = random.Random(6)
    samples = ["".join(rng.choice(a) for _ in range(600)) for a in ("abcd ", "cdefé ")]
    rows = [language_id._automaton(pa.table({"lang": ["ab"[k]], "passage": [s]})).to_pylist()[0] for k, s in enumerate(samples)]
    texts = ["".join(rng.choice("abcdefé q") for _ in range(n)).lower() for n in (1, 5, 300, 2000)] + [samples[0][20:90], ""]
    data = "".join(texts).encode()
    spelled = language_id._spelled(np.frombuffer(data, dtype=np.uint8), np.cumsum([0] + [len(t.encode()) for t in texts]))
    got = language_id._Languages(rows).phrases(*spelled)
    letters, bounds = spelled[0].tobytes(), spelled[1]
    for k, row in enumerate(rows):
        sample = language_id._spelled(np.frombuffer(samples[k].encode(), dtype=np.uint8), np.array([0, len(samples[k].encode())]))[0].tobytes()
        assert got[k].tolist() == [plain_phrases(sample, letters[a:b]) for a, b in zip(bounds, bounds[1:])]


def test_languages_of_held_out_and_odd_texts(spark):
    words = {"aa": ["kala", "mura", "toki", "sano"], "bb": ["brecht", "stolz", "grund", "zwerg"], "cc": ["кот", "дом", "лес", "мир"]}
    rng = random.Random(7)
    rows = [(k, " ".join(rng.choices(words[lang], k=rng.randrange(3, 30))), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(1000 + k, rows[0][1], "aa") for k in range(100)]  # copies teach no more than one text
    odd = [(2000, None, "aa"), (2001, "", "bb"), (2002, "12 !? 　", "cc"), (2003, "x" * 100_000, None), (2004, "TOKI, Sano!", None), (2005, "ДОМ", None)]
    docs = spark.createDataFrame([(i, t, lang, None, "x", 7) for i, t, lang in rows + odd], DOCS)
    learnt = language_id.learn_languages(docs, docs.doc_id % 2 == 0)
    got = defaultdict(list)
    for r in language_id.identify(docs, learnt).collect():
        got[r["doc_id"]].append((r["lang_pred"], r["score"]))
    assert all(got[i][0][0] == lang for i, _, lang in rows)
    assert [got[i] for i in (2000, 2001, 2002)] == [[("und", 0.0)]] * 3
    assert got[2003][0][0] in words and got[2004][0][0] == "aa" and got[2005][0][0] == "cc"
    assert all(0 <= s <= 1 for rs in got.values() for _, s in rs) and len(got) == len(rows) + len(odd)
    nothing = language_id.learn_languages(docs, docs.doc_id < 0)
    assert nothing == [] and {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), learnt).count() == 0
