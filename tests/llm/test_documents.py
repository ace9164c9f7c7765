"""Document filters against brute force, on small made-up corpora. Credentials,
insults and benchmark questions in them are invented for the tests."""

import collections
import random
import re
import zlib

import numpy as np
import pytest

from txmon.llm import credentials, golay, leaks, near_duplicates, quality_rules, toxicity

RND = random.Random(5)
WORDS = ["".join(RND.choice("abcdefghijklmnop") for _ in range(RND.randint(2, 8))) for _ in range(600)]


def prose(n, seed):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def test_golay_keys_cover_two_errors():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 2_000)
    keys, _ = golay.nearby(words)
    assert set(golay.decode(golay.decode(words) << 11 | 0)) <= set(range(4096))
    for errors in (1, 2):
        flips = np.array([sum(1 << int(b) for b in rng.choice(23, errors, replace=False)) for _ in words])
        others, _ = golay.nearby(words ^ flips)
        assert all(set(a) & set(b) for a, b in zip(keys.tolist(), others.tolist(), strict=True))
        if errors == 1:
            assert all(d in a for d, a in zip(golay.decode(words ^ flips).tolist(), keys.tolist(), strict=True))


def test_near_duplicate_groups_match_brute_force(docs):
    base = [prose(300, i) for i in range(40)]
    near = [t.replace(t.split()[5], "changed", 1) for t in base[:25] for _ in range(2)]
    texts = [None, "", " \n", "one", "ONE", *base, *near, *[f"{base[0]} {w}" for w in WORDS[:60]]]
    df = docs(texts)
    rows = near_duplicates.near_duplicate_groups(df.union(df.limit(4))).collect()
    assert len(rows) == len(texts) + 4
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            best = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            if best < group[a]:
                group[a], changed = best, True
    assert {r.doc_id: r.component_id for r in rows} == group
    kept = near_duplicates.drop_near_duplicates(df.union(df.limit(4)))
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert near_duplicates.near_duplicate_groups(docs([])).count() == 0


def test_different_texts_under_one_id_all_stay(docs):
    texts = [prose(200, i) for i in range(12)]
    df = docs([*texts, *texts[:3]])
    for same in ("CAST(NULL AS long)", "7L", "IF(doc_id % 2 = 0, 7L, NULL)"):
        kept = near_duplicates.drop_near_duplicates(df.withColumn("doc_id", near_duplicates.F.expr(same)))
        assert kept.columns == df.columns and sorted(r.text for r in kept.collect()) == sorted(texts)


def test_links_need_a_covered_distance(docs):
    with pytest.raises(ValueError):
        near_duplicates.near_duplicate_groups(docs(["a"]), max_bits=5)


def test_benchmark_leaks_match_brute_force(spark, docs):
    items = [(i, prose(n, 100 + i)) for i, n in enumerate((3, 15, 20, 37, 58))] + [(9, None), (10, "")]
    whole = items[3][1]
    texts = [None, "", prose(500, 1), f"{prose(50, 2)} {whole.upper()}, {prose(9, 3)}", whole.rsplit(" ", 1)[0] + " other",
             " | ".join(items[4][1].split()), whole.replace(" ", " x ", 3), items[0][1], f"{prose(3_000, 4)} {items[1][1]} {items[2][1]}",
             *[" ".join(items[i][1].split()[first:last]) for i, first, last in ((1, 0, -1), (1, 1, None), (4, 0, -10), (4, 0, -12), (0, 0, -1))]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.benchmark_leaks(docs(texts), benchmark).collect()

    def parts(words):
        size = min(5, len(words))
        return collections.Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))

    want = set()
    for doc, text in enumerate(texts, 1):
        words = re.findall(r"\w+", (text or "").lower())
        for item, question in items:
            asked = (question or "").lower().split()
            for at in range(max(1, len(words) - len(asked) + 1) if asked and words else 0):
                a, b = parts(words[at : at + len(asked)]), parts(asked)
                if (a & b).total() >= 0.8 * (a | b).total():
                    want.add((doc, item))
    assert {(10, 1), (11, 1), (12, 4)} <= want
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    several = [leaks.LeakFinder(part).find_all([t or "" for t in texts]) for part in leaks.item_passes(benchmark, items_per_pass=2)]
    assert {(i, leak[0]) for run in several for i, text in enumerate(run, 1) for leak in text} == want
    assert sorted(r.doc_id for r in leaks.drop_leaked(docs(texts), benchmark).collect()) == sorted(set(range(1, len(texts) + 1)) - {d for d, _ in want})
    assert leaks.benchmark_leaks(docs([]), benchmark).count() == 0


def test_credentials(docs):
    shared, own = "ghp_" + "aB3dE5gH7jK9" * 3, "ghp_" + "zY8xW6vU4tS2" * 3
    texts = [None, "", 'x Password: "hunter2hunter2" é', "ſecret=abcdefgh1 token=short AKIA" + "Q" * 12, "f" * 40, *[f"doc {shared}"] * 4, f"key {own}"]
    rows = {r.doc_id: r for r in credentials.judged_credentials(docs(texts)).collect()}
    assert len(rows) == len(texts)
    kinds = {i: [credentials.KINDS[f.rank] for f in r.finds] for i, r in rows.items()}
    assert kinds[1] == kinds[2] == [] and kinds[3] == ["assign"] and kinds[4] == ["access"] and kinds[5] == ["hex"]
    assert all(f.shared and not f.live for i in range(6, 10) for f in rows[i].finds)
    assert all(f.live for f in rows[10].finds) and kinds[10] == ["token"]
    clean = {r.doc_id: r for r in credentials.remove_credentials(docs(texts)).collect()}
    assert len(clean) == len(texts) and clean[1].text is None
    assert clean[3].text == f"x {credentials.REPLACEMENT}\" é" and clean[3].n_chars == len(clean[3].text)
    assert clean[6].text == texts[5] and own not in clean[10].text
    assert credentials.judged_credentials(docs([])).count() == 0


def test_a_value_in_many_repositories_is_a_copy(docs):
    """The tokens are made up for the test."""
    copied, own = "ghp_" + "aB3dE5gH7jK9" * 3, "ghp_" + "zY8xW6vU4tS2" * 3
    df = docs([f"doc {copied}"] * 30 + [f"key {own}"] * 2).withColumn("source", credentials.F.lit("one"))
    rows = {r.doc_id: r.finds[0] for r in credentials.judged_credentials(df).collect()}
    assert all(rows[i].shared and not rows[i].live for i in range(1, 31))
    assert all(rows[i].live and not rows[i].shared for i in (31, 32))


def test_credentials_of_texts_under_one_id_stay_apart(docs):
    """The passwords are made up for the test."""
    texts = ["a password=hunter2hunter2", "longer text, secret=abcdefgh12345", "plain", "plain", None]
    for same in ("CAST(NULL AS long)", "7L"):
        df = docs(texts).withColumn("doc_id", credentials.F.expr(same))
        assert sorted(len(r.finds) for r in credentials.judged_credentials(df).collect()) == [0, 0, 0, 1, 1]
        clean = [r.text for r in credentials.remove_credentials(df).collect()]
        removed = credentials.REPLACEMENT
        assert sorted(clean, key=str) == sorted([f"a {removed}", f"longer text, {removed}", "plain", "plain", None], key=str)


def test_restoring_disguised_words():
    corpus = ["the idiot and the stupid clown were pathetic losers " * 30, prose(2_000, 9)]
    restorer = toxicity.Restorer(toxicity.gram_costs(toxicity.count_grams(corpus, toxicity.letter_codes())))
    for disguised, word in (("1d10t", "idiot"), ("s t u p i d", "stupid"), ("p@th3tic", "pathetic"), ("cloooown", "clown"), ("$tup1d", "stupid")):
        found = [restorer.restore(m[0]) for m in toxicity.DISGUISED.finditer(f"you {disguised}, go")]
        assert word in found, (disguised, found)


def test_words_are_found_by_their_outline():
    lexicon = dict.fromkeys(("idiot", "stupid", "loser", "moron"), 3.0)
    corpus = ["the idiot and the stupid clown were pathetic losers and a loser, moron " * 30, prose(2_000, 9)]
    restorer = toxicity.Restorer(toxicity.gram_costs(toxicity.count_grams(corpus, toxicity.letter_codes())))
    looks = toxicity.lexicon_outlines(lexicon)
    for disguised in ("idio7", "stuupid", "id-iot", "st.upid", "MORÓN", "m.o.r.0.n", "idiot"):
        odds, words = toxicity.evidence(f"you {disguised}, go", lexicon, looks, restorer)
        assert odds > 0 and words > 0, disguised
    assert restorer.restore("loser$") == "losers"
    assert toxicity.evidence("you idea, stoop lose more on", lexicon, looks, restorer) == (0.0, 0.0)


def test_toxicity_learns_and_keeps_odd_rows(spark, docs):
    insults = ["idiot", "stupid", "clown", "moron"]
    texts = [f"{prose(30, i)} {insults[i % 4]} {insults[i // 4 % 4]}" if i % 5 == 0 else prose(30, i) for i in range(400)]
    df = docs([*texts, None, "", f"{prose(20, 999)} 1d10t and s t u p i d"])
    labels = spark.createDataFrame([(i + 1, int(i % 5 == 0)) for i in range(400)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(df, labels)
    rows = {r.doc_id: r for r in toxicity.score_documents(df, model).collect()}
    assert len(rows) == 403 and all(0 <= r.score <= 1 for r in rows.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    held = [i for i in range(1, 401) if rows[i].held_out]
    assert np.mean([rows[i].predicted == int((i - 1) % 5 == 0) for i in held]) > 0.95
    assert rows[401].predicted == rows[402].predicted == 0 and rows[403].predicted == 1
    kept = toxicity.drop_toxic(df, model)
    assert kept.columns == df.columns and kept.count() == sum(1 - r.predicted for r in rows.values())
    untrained = toxicity.fit_toxicity(docs([]), labels.where("false"))
    assert toxicity.score_documents(docs([]), untrained).count() == 0


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, lines = collections.Counter(windows), [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_text_counts_match_plain_counting(docs):
    texts = ["", "é　x y\x1cz", "a b c d e a b c d e", "x\nx\n \nx\r\nx", "a a a a a a a", *[prose(40, i) + "\n" + prose(7, i % 3) * 2 for i in range(20)]]
    for text in texts:
        counts = dict(zip(quality_rules.COUNTS, quality_rules.text_counts(text), strict=True))
        assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"], counts["n_repeat_words"]) == slow_counts(text)
    rows = quality_rules.with_text_counts(docs([None, "two words"])).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [0, 2]


def test_quality_rules_learn_a_threshold(spark, docs):
    texts = [" ".join(w + "###" for w in prose(40, i).split()) if i % 4 == 0 else prose(40, i) for i in range(300)]
    counts = quality_rules.with_text_counts(docs([*texts, None, ""]))
    labels = spark.createDataFrame([(i + 1, int(i % 4 != 0)) for i in range(200)] + [(3, None)], "doc_id long, quality int")
    rules = quality_rules.fit_quality_rules(counts, labels)
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(counts, rules).collect()}
    assert rules and all(rows[i + 1].kept == (i % 4 != 0) for i in range(300))
    assert rows[301].base_failed and not rows[302].kept
    assert quality_rules.fit_quality_rules(counts, labels.where("false")) == []


def test_near_duplicate_joins_stay_on_the_executors(spark):
    """However small its tables are, no join of the groups is built by the driver."""
    docs = spark.createDataFrame([(i, prose(30, i // 2)) for i in range(10)], "doc_id long, text string")
    for found in (near_duplicates.near_duplicate_groups(docs), near_duplicates.drop_near_duplicates(docs)):
        assert found.count() in (5, 10)
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
