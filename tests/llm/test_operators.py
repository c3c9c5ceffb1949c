"""Operators of the training-data package against plain versions, on small rows made up for the tests."""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spendgrid.llm import (contamination, language_model, mixing, near_duplicates, neighbours, pseudonyms, rollups, token_files,
                           toxicity, urls)
from spendgrid.llm.components import components
from spendgrid.llm.encode import Encoder, tokenizer_file
from spendgrid.llm.huffman import Codebook, code_lengths
from spendgrid.session import work_dir

DOCS = "doc_id bigint, text string, lang string, source string, score string"


def prose(seed: int, n: int, vocabulary: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.expovariate(0.1)) % vocabulary}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, nulls, empty and odd ones, and a column that clashes with results."""
    base = prose(1, 200)
    texts = [base, base, base.upper(), base + " more", None, "", "  \n ", "two words", "two words", prose(2, 3000), "ein Wort é 日本"]
    texts += [prose(k, 40) for k in range(10, 40)]
    rows = [(k, t, "en" if k % 3 else None, "hot" if k % 2 else ("b" if k % 4 else None), "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_encoder_equals_the_tokenizer_on_odd_spacing():
    code = Encoder(tokenizer_file())
    for text in ["", " ", "a  b", "a   b", "a\n b", "a \n\nb ", "it's a.b, c.", "é è.", "日本 語。", "<|endoftext|> x", "x  y", None]:
        assert code.encode([text])[0].tolist() == code.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_marks_and_line_ends_after_words_need_no_further_tokenizing():
    code, text = Encoder(tokenizer_file()), "One word*** éa&&& end.\nNext, last!\nline"
    expected = code.tokenizer.encode(text, add_special_tokens=False).ids
    asked = []

    class Asked:
        def encode(self, piece, **options):
            asked.append(piece)
            return code.tokenizer.encode(piece, **options)

    code.heads.tokenizer = code.rest.tokenizer = Asked()
    assert code.encode([text])[0].tolist() == expected
    assert set(asked) <= {"***", "&&&", ".", ",", "!", "\n"}


@pytest.mark.parametrize("limit", [9, 20])
def test_code_lengths_are_limited_complete_and_decodable(limit):
    rng = np.random.default_rng(3)
    counts = np.maximum(1, (1e7 / np.arange(1, 301) ** 3).astype(np.int64))
    counts[7] = 0
    lengths = code_lengths(counts, limit)
    assert lengths.max() <= limit and lengths[7] == 0
    assert sum(2.0 ** -x for x in lengths[lengths > 0].tolist()) == 1.0
    used = np.flatnonzero(counts)
    sizes = np.array([0, 1, 128, 129, 5000])
    symbols = rng.choice(used, sizes.sum())
    book = Codebook(lengths)
    payload, _, marks = book.encode(symbols, np.concatenate([[0], np.cumsum(sizes)]))
    assert np.array_equal(book.decode(payload, marks, sizes), symbols)


def test_token_files_round_trip(spark, docs, none):
    path = work_dir(spark, "tokens")
    token_files.write_tokens(docs, path)
    got = {r["doc_id"]: r for r in token_files.read_tokens(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    for r in sorted(docs.collect()):
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        assert (got[r["doc_id"]]["start"], got[r["doc_id"]]["size"]) == (start, len(ids))
        assert zlib.crc32(got[r["doc_id"]]["ids"]) == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    path = work_dir(spark, "tokens")
    token_files.write_tokens(none, path)
    assert token_files.read_tokens(spark, path).count() == 0


def test_mix_meets_targets(docs, none):
    rows = mixing.mixture(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r["copies"] <= 3 for r in rows)
    total = sum(r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    assert math.isclose(sum(rs[0]["target"] for rs in by_source.values()), total)
    for rs in by_source.values():
        taken = sum(r["size"] * r["copies"] for r in rs)
        assert rs[0]["source_size"] == sum(r["size"] for r in rs)
        assert abs(taken - rs[0]["target"]) <= max(r["size"] for r in rs)
    assert sorted(rows, key=str) == sorted(mixing.mixture(docs).collect(), key=str)
    assert mixing.mixture(none).count() == 0


def test_url_rules_and_models(spark):
    good = [(k, f"https://Blog.site{k % 9}.com/page-{k}?q#x") for k in range(60)]
    bad = [(100 + k, f"http://win{k}.casino{k % 7}.net/bonus-{k}") for k in range(60)]
    odd = [(200, None), (201, "no address"), (202, "http://HOST.com"), (203, "http://news.site3.org/page-7"), (204, "http://x.casino3.org/bonus-8")]
    rules = [("com", "/", "allow"), ("net", "/bonus", "block"), ("casino3.net", "/bonus-1", "allow")]
    got = {r["page_id"]: r for r in urls.judge(spark.createDataFrame(good + bad + odd, "page_id bigint, url string"), rules).collect()}
    assert (got[0]["host"], got[0]["path"], got[0]["rule"], got[0]["verdict"]) == ("blog.site0.com", "/page-0", "com/", "allow")
    assert got[110]["rule"] == "casino3.net/bonus-1" and got[101]["verdict"] == "block"
    assert (got[200]["host"], got[201]["path"], got[202]["path"], got[202]["rule"]) == ("", "", "", None)
    assert (got[203]["verdict"], got[204]["verdict"]) == ("allow", "block")
    assert urls.judge(spark.createDataFrame([], "page_id bigint, url string"), rules).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Invented numbers and names, only shaped like personal data.
    rows = [(1, "4111 1111 1111 1111 and 4111111111111111 but 4111111111111112, 2024-02-29 or 2023-02-30"),
            (2, "on 2024-02-29 +1 (255) 555-8013 from 10.0.0.1, a.b@c.org"), (3, None), (4, "")]
    got = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id bigint, text string"), "key").collect()}
    spaced, _, plain = got[1].partition(" and ")
    assert spaced.replace(" ", "") == plain[:16] != "4111111111111111" and len(spaced) == 19
    assert "4111111111111112" in got[1] and "2023-02-30" in got[1]
    assert got[2].split()[1] in got[1] and "2024-02-29" not in got[1] + got[2]
    assert not any(x in got[2] for x in ("555-8013", "10.0.0.1", "a.b@c.org")) and got[2].split()[2] == "+1"
    assert (got[3], got[4]) == (None, "")
    numbers = spark.range(12).select(pseudonyms.permuted(F.col("id"), F.lit(3), F.lit(4), "key", "test").alias("n"))
    assert sorted(r["n"] for r in numbers.collect()) == list(range(12))


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(k, rng.normal(size=8).astype(float).tolist()) for k in range(300)]
    rows += [(300 + k, rows[10][1]) for k in range(20)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (404, [1.0, 2.0]), (405, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(table.where("vec_id % 10 = 0"), table).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    x = np.array([v for _, v in rows[:320]], dtype=np.float32).astype(float)
    size = np.sqrt((x * x).sum(axis=1))
    for q in range(0, 320, 10):
        score = (x * x[q]).sum(axis=1) / (size * size[q])
        assert got[q] == [k for k in np.lexsort((np.arange(320), -score)).tolist() if k != q][:5]
    assert set(got) == set(range(0, 320, 10))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(90, 80), (80, 80)], "a bigint, b bigint")
    assert {r["id"]: r["root"] for r in components(links).collect()} == {**{k: 1 for k in range(2, 41)}, 90: 80}


def test_near_duplicates_equal_all_pairs(spark, none):
    base = prose(5, 120, 5000).split()
    texts = []
    for k in range(60):  # a chain of edits: neighbours are alike, the ends are not
        base[(k * 7) % 120] = f"new{k}"
        texts.append(" ".join(base))
    texts += [texts[3], texts[3].upper(), None, "", " ", "a b", "A  b", "a c"]
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(table, 85).collect()}
    assert got == {k: (len(sets[k]), root[k], root[k] == k) for k in range(len(texts))}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_toxicity_folds_learns_and_excepts(spark, none):
    # Invented insults and texts; "grumf..." stands for a word that only the labels reveal.
    clean = [(k, prose(k, 50)) for k in range(60)]
    toxic = [(100 + k, f"{prose(k + 500, 50)} grumf{'abcdef'[k % 6]} ") for k in range(60)]
    docs = spark.createDataFrame(clean + toxic, "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") >= 100).cast("int").alias("toxic"))
    lexicon = toxicity.learn_lexicon(docs, labels)
    odd = spark.createDataFrame([(1, "you 1D10T"), (2, "you mоrоn"), (3, "the trash can is full"), (4, None), (5, ""), (6, "a grumfz " + prose(9, 30))],
                                "doc_id bigint, text string")
    got = {r["doc_id"]: r["score"] >= toxicity.CUT for r in toxicity.score_texts(odd, lexicon).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: True}
    assert toxicity.learn_lexicon(none, labels).weights == toxicity.Lexicon().weights


def test_folding_sees_through_accents_capitals_and_unseen_characters():
    hidden = ["i\u0301diot", "id\u200biot", "id\u00adiot", "IDI\u041eT", "1d\u0456\u043et", "\uff29diot"]  # made-up disguises
    assert {toxicity.fold(word) for word in hidden} == {" idiot "}
    assert toxicity.fold("\u0401\u041b\u041a\u0410") == toxicity.fold("\u0435\u043b\u043a\u0430")  # capitals and accents outside Latin
    assert toxicity.fold("\ud55c\uad6d\uc5b4 \u65e5\u672c\u304c") == " \ud55c\uad6d\uc5b4 \u65e5\u672c\u304c "


def test_an_empty_batch_uses_up_its_id(spark, docs):
    path = work_dir(spark, "rollup")
    counts = rollups.token_numbers(docs, "v1")
    rollups.commit(rollups.added(counts.limit(0)), path, "first")
    rollups.commit(rollups.added(counts), path, "first")
    assert rollups.totals(spark, path).isEmpty()


def test_rollups_add_revise_and_ignore_repeats(spark, docs):
    path = work_dir(spark, "rollup")
    counts = rollups.token_numbers(docs, "v1").cache()
    rollups.commit(rollups.added(counts), path, "first")
    before = sorted(map(str, rollups.totals(spark, path).collect()))
    rollups.commit(rollups.added(counts), path, "first")
    assert sorted(map(str, rollups.totals(spark, path).collect())) == before
    recount = counts.withColumn("tokens", F.col("tokens") + 1)
    rollups.commit(rollups.revised(counts, recount), path, "second")
    total = rollups.totals(spark, path).agg(F.sum("documents"), F.sum("tokens")).first()
    assert tuple(total) == tuple(recount.agg(F.count("*"), F.sum("tokens")).first())
    rollups.commit(rollups.deleted(recount), path, "third")
    assert rollups.totals(spark, path).count() == 0


@pytest.mark.parametrize("block_tokens", [1 << 20, 150])
def test_backoff_model_is_normalised_and_matches_a_plain_one(spark, docs, none, monkeypatch, block_tokens):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(language_model, "BUCKET_KEYS", 1000)
    train = F.col("doc_id") % 5 != 0
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, train).collect()}
    texts = {r["doc_id"]: [*(r["text"] or "").lower().split(), None] for r in docs.collect()}
    runs = {n: Counter() for n in (1, 2, 3)}
    for k, text in texts.items():
        if k % 5:
            after_end = [None, *text]
            runs[1].update((w,) for w in text)
            runs[2].update(zip(after_end, text))
            runs[3].update(zip(after_end, text, text[1:]))

    def keep(counts):
        n = Counter(counts.values())
        return language_model.discounts(np.array([n[c] for c in range(1, language_model.RELIABLE + 2)], dtype=float))

    kept, follow = {}, defaultdict(list)
    for n, counts in runs.items():
        share = keep(counts)
        for run, c in counts.items():
            kept[run] = c * share[min(c, 6)]
            follow[run[:-1]].append(run)
    total, seen = sum(runs[1].values()), sum(kept[w] for w in runs[1])
    unseen = max(total - seen, 0.5)

    @cache
    def rest(before):
        """The count of a run, with one more if no successor is discounted, and the factor of its unseen successors."""
        count, held = runs[len(before)][before], sum(kept[run] for run in follow[before])
        whole = count if held < count - 1e-6 else count + 1
        return whole, (1 - held / whole) / (1 - sum(chance(run[1:]) for run in follow[before]))

    @cache
    def chance(run):
        if len(run) == 1:
            return kept.get(run, unseen) / (seen + unseen)
        if run[:-1] not in runs[len(run) - 1]:
            return chance(run[1:])
        whole, factor = rest(run[:-1])
        return kept[run] / whole if run in kept else factor * chance(run[1:])

    for before in [*runs[1], *[pair for pair in runs[2] if pair[-1] is not None]]:
        assert math.isclose(sum(chance((*before, *w)) for w in [*runs[1], ("never seen",)]), 1)
    for k, text in texts.items():
        after_end = [None, *text]
        score = sum(math.log10(chance(tuple(after_end[max(0, i - 1):i + 2]))) for i in range(len(text)))
        assert math.isclose(got[k]["score"], score, rel_tol=1e-9)
        assert (got[k]["n_tokens"], got[k]["n_known"]) == (len(text), sum((w,) in runs[1] for w in text))
        base = sum(math.log10((runs[1][w,] + 1) / (total + len(runs[1]) + 1)) for w in text)
        assert math.isclose(got[k]["base_score"], base, rel_tol=1e-9) and got[k]["train_tokens"] == total
    assert language_model.score_texts(none, train).count() == 0


def test_passages_and_their_offsets(spark, none):
    item = " ".join(f"q{k}" for k in range(14))
    items = spark.createDataFrame([(7, item), (8, item), (9, "short one"), (10, None), (None, "no id here")], "item_id bigint, text string")
    texts = ["Before, " + item.upper().replace(" ", "; ") + "! after", " ".join(f"q{k}" for k in range(9)), "a short, ONE b", None, "", "no id here"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in contamination.find_passages(table, items).collect()}
    assert [(got[k]["n_words"], got[k]["n_hit"], got[k]["items"]) for k in range(6)] == [
        (16, 14, [7, 8]), (9, 0, []), (4, 2, [9]), (0, 0, []), (0, 0, []), (3, 3, [])]
    assert [texts[2][a:b] for a, b in got[2]["spans"]] == ["short, ONE"]
    assert contamination.find_passages(none, items).count() == 0
    assert contamination.find_passages(table, items.limit(0)).where("n_hit > 0").count() == 0


def test_mixed_rows_follow_the_mixture_without_or_with_repeated_ids(spark, docs):
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 20)).withColumn("size", F.lit("a column of its own"))
    expected = Counter()
    for r in mixing.mixture(odd).collect():
        expected[r["doc_id"], r["source"], r["size"]] += r["copies"]
    rows = corpus_pipeline.mix_sources(spark, odd, "")
    assert rows.columns == odd.columns
    got = Counter((r["doc_id"], r["source"], len((r["text"] or "").split())) for r in rows.collect())
    assert got == +expected and any(k[0] is None for k in got)


def test_every_text_of_a_repeated_id_keeps_its_near_copies(spark):
    texts = [prose(k, 100, 5000) for k in range(70, 76)]
    rows = [(1, t) for t in texts] + [(10 + k, t + " more") for k, t in enumerate(texts)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["component_id"] for r in got} == {1}


def test_one_row_stays_of_repeated_rows_and_near_copies(spark):
    a, b, c = (prose(k, 100, 5000) for k in (80, 81, 82))
    rows = [(1, a), (1, a), (2, a + " more"), (None, a), (3, b), (2, b + " more"), (4, c), (None, "no id"), (None, "no id")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = Counter(map(tuple, corpus_pipeline.drop_near_duplicates(spark, table, "").collect()))
    assert max(got.values()) == 1 and got[1, a] == got[4, c] == got[None, "no id"] == 1 and got[None, a] == 0


def test_a_batch_sent_again_with_other_rows_changes_nothing(spark, docs):
    path = work_dir(spark, "rollup")
    counts = rollups.token_numbers(docs, "v1").cache()
    rollups.commit(rollups.added(counts), path, "first")
    before = sorted(map(str, rollups.totals(spark, path).collect()))
    for more in range(1, 6):
        rollups.commit(rollups.added(counts.withColumn("tokens", F.col("tokens") + more)), path, "first")
        assert sorted(map(str, rollups.totals(spark, path).collect())) == before


def test_toxicity_is_calibrated_on_repeats_and_harmless_phrases(spark):
    # Invented texts: the clean ones repeat a weak word or hold it in a harmless phrase, the toxic ones hold a strong one.
    clean = [(k, f"{prose(k, 40)} {'clown ' * 6 if k % 2 else 'trash can '}") for k in range(40)]
    toxic = [(100 + k, f"{prose(k + 500, 40)} {'idiot ' * 5}") for k in range(40)]
    docs = spark.createDataFrame(clean + toxic, "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") >= 100).cast("int").alias("toxic"))
    scored = toxicity.score_texts(docs, toxicity.learn_lexicon(docs, labels)).collect()
    assert all((r["score"] >= toxicity.CUT) == (r["doc_id"] >= 100) for r in scored)


def test_totals_of_all_batches_equal_one_count(spark, data_root, monkeypatch):
    from spendgrid.llm import queries

    folder, sent, commit = os.path.join(data_root, "sf0.001"), [], rollups.commit
    monkeypatch.setattr(rollups, "commit", lambda changes, path, batch: (sent.append(batch), commit(changes, path, batch)))
    got = queries.token_totals(spark, folder).select(*rollups.BY, "documents", "tokens").collect()
    counts = rollups.token_numbers(spark.read.parquet(f"{folder}/documents.parquet"), "byte_bpe_50k")
    plain = counts.groupBy(*rollups.BY).agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens")).collect()
    assert sorted(map(str, got)) == sorted(map(str, plain))
    assert len(sent) > len(set(sent)) > 3


def test_plain_phone_numbers_and_common_dates_are_replaced(spark):
    # Invented numbers and dates.
    values = ["212-555-0147", "212.555.0147", "12/31/1999", "31/12/1999", "31.12.1999", "1.2.2003", "1999-12-31"]
    rows = [(k, f"on {v}, or") for k, v in enumerate([*values, "31.02.1999", "31/31/1999"])]
    got = {r["doc_id"]: r["text"][3:-4] for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id bigint, text string"), "key").collect()}
    assert all(got[k] != v and [c for c in got[k] if not c.isdigit()] == [c for c in v if not c.isdigit()] for k, v in enumerate(values))
    assert (got[7], got[8]) == ("31.02.1999", "31/31/1999") and int(got[3][:2]) > 12
    assert got[2].split("/") == [got[6][5:7], got[6][8:], got[6][:4]] and got[4].split(".") == got[6].split("-")[::-1]


def test_labelled_texts_stay_off_the_driver(spark):
    # Invented texts of many words, each of which occurs once; only the toxic ones share a word.
    docs = spark.range(60).selectExpr(
        "id AS doc_id", "concat(if(id < 30, 'grumfel ', ''), array_join(transform(sequence(1, 15000), k -> concat(char(97 + k % 26), hex(id * 15000 + k))), ' ')) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id < 30) AS toxic")
    size = docs.selectExpr("sum(length(text))").first()[0]
    tracemalloc.start()
    try:
        lexicon = toxicity.learn_lexicon(docs, labels)
        assert tracemalloc.get_traced_memory()[1] < size / 2
    finally:
        tracemalloc.stop()
    assert " grumfel " in lexicon.weights


@pytest.mark.parametrize("keys", [[], [7], [2 ** 64 - 1, 0, 2 ** 64 - 1, 1, 0], [5, 1 << 63, 4, 5, 1 << 63]])
def test_distinct_keys_with_their_places(keys):
    keys = np.array(keys * 50, dtype=np.uint64)
    found = language_model._distinct(keys)
    for got, expected in zip(found, np.unique(keys, return_index=True, return_inverse=True)):
        assert got.tolist() == expected.tolist()


def test_held_out_toxicity_on_the_small_tables(spark, data_root):
    from spendgrid.llm import queries

    folder = os.path.join(data_root, "sf0.01")
    found = queries.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    row = found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right")).first()
    assert row["right"] > 0.9


def test_dates_stay_in_the_calendar_and_apart(spark):
    low, high = pseudonyms.DATE_SIDES
    days = spark.range(low * high).select(pseudonyms.permuted(F.col("id"), F.lit(low), F.lit(high), "key", "date").alias("day"))
    assert tuple(days.agg(F.min("day"), F.max("day"), F.count_distinct("day")).first()) == (0, low * high - 1, low * high)
    last = spark.range(1).select(F.date_add(F.lit(pseudonyms.FIRST_DAY).cast("date"), low * high - 1).cast("string")).first()[0]
    assert last == "2099-12-31"


def test_stages_judge_each_row_by_its_own_text_and_keep_its_columns(spark, tmp_path):
    passage = " ".join(f"exam{k}" for k in range(12))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(k, 1, int(k % 2)) for k in range(40)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # Invented texts; the odd ones repeat an insult.
    rows = [(k, prose(k, 30) + (" you worthless idiot" if k % 2 else "")) for k in range(40)]
    rows += [(None, "asked: " + passage), (50, passage), (50, "clean, same id"), (None, "clean, no id"), (51, None), (52, "")]
    columns = "doc_id bigint, text string, score string, text_hash string, dropped_hash string, document string"
    docs = spark.createDataFrame([(*r, "s", "h", "d", "w") for r in rows], columns)
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_passages):
        left = stage(spark, docs, str(tmp_path))
        assert left.schema.simpleString() == docs.schema.simpleString(), stage.__name__
        assert {tuple(r)[2:] for r in left.collect()} == {("s", "h", "d", "w")}, stage.__name__
    kept = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect())
    assert kept == Counter(r for r in rows if not (r[1] or "").endswith(passage))
    clean = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).where("doc_id < 40").collect()}
    assert clean == set(range(0, 40, 2))
    coded = corpus_pipeline.encode_tokens(spark, docs, str(tmp_path))
    assert coded.count() == docs.count() and coded.agg(F.min("size")).first()[0] == 1
