"""Toxicity and language classifiers: held-out accuracy on texts made up for the tests."""

import math
import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from pulseboard.llm.language import BUCKETS, fit_languages, identify
from pulseboard.llm.samples import held_out
from pulseboard.llm.toxicity import Lexicon, density, fit_lexicon, fold, toxicity

INSULTS = ("blorfing", "zagwit", "snurk")  # invented insults


def words(draw, letters, count=60):
    return ["".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(count)]


def test_folding():
    assert fold("1D10T!! $tupid sch$$t th$$$ 4481 Élan \u0456d\u0456ot b\u00e9a_x") == " idiot stupid schsst th 4481 elan idiot bea x "
    assert fold(None) == fold(" .\n") == "  "


def test_harmless_phrases_and_length():
    automaton = Lexicon({" trash": 2.0}).automaton()
    assert density("a trash can", automaton) == 0
    assert density("what trash", automaton) == density("TR4SH", automaton) == 0.2
    assert density("trash " + "word " * 19, automaton) == 0.1


def test_lexicon_is_learned_from_labels(spark):
    draw, documents, labels = random.Random(1), [], []
    for i in range(600):
        text, toxic = words(draw, "aeioulmnrst"), i % 4 == 0
        if toxic:
            text[5:5] = draw.sample(INSULTS, 2)
        documents.append((i, " ".join(text), 0.5))
        labels.append((i, int(toxic)))
    documents += [(1000, None, None), (1001, "", None), (None, "zagwit", None), (1002, "Zagw1t " * 9, None)]
    labels += [(1000, 1), (1001, None), (None, 1), (5000, 0)]
    documents = spark.createDataFrame(documents, "doc_id bigint, text string, score double")
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    lexicon = fit_lexicon(documents, labels)
    found = dict(documents.select("doc_id", toxicity(F.col("text"), lexicon)).collect())
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(600))
    assert found[1000] == found[1001] == 0 and found[1002] > 0.5
    empty = fit_lexicon(documents, labels.limit(0))
    assert documents.select(toxicity(F.col("text"), empty).alias("s")).where("s > 0").isEmpty()


def test_languages_are_told_apart(spark):
    draw, alphabets = random.Random(2), {"xx": "aeiounrst", "yy": "aouklmhpv"}  # invented languages
    rows = [(i, " ".join(words(draw, alphabets[lang])), lang) for i in range(200) for lang in [("xx", "yy")[i % 2]]]
    rows += [(300, None, "xx"), (301, "123 !?", "yy"), (302, "", None), (303, "OUKLM HPV", None), (None, "rst", "xx")]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, lang string, lang_pred string")
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    found = {r.doc_id: r for r in identify(documents, *model).collect()}
    tested = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(tested) > 20 and all(found[i].lang_pred == ("xx", "yy")[i % 2] for i in tested)
    assert [(found[i].lang_pred, found[i].score) for i in (300, 301, 302)] == [("und", 0.0)] * 3
    assert found[303].lang_pred == "yy" and 0.5 < found[303].score <= 1
    assert {r.lang_pred for r in identify(documents, *fit_languages(documents.limit(0))).collect()} == {"und"}


def test_harmless_matches_equal_a_plain_comparison():
    draw = random.Random(4)
    automaton = Lexicon({" ab": 1.0, " ab ": 2.0, " c": 0.5}, benign=("ab c", "c ab", "c c c")).automaton()
    for _ in range(300):
        text = " ".join(draw.choices(["ab", "c", "x", "abc"], k=draw.randint(1, 12)))
        folded = fold(text)
        places = lambda term: [(i, i + len(term)) for i in range(len(folded)) if folded.startswith(term, i)]
        harmless = [p for phrase in ("ab c", "c ab", "c c c") for p in places(fold(phrase))]
        total = sum(w for term, w in ((" ab", 1.0), (" ab ", 2.0), (" c", 0.5)) for a, b in places(term) if not any(x <= a and b <= y for x, y in harmless))
        assert density(text, automaton) == total / max(10, folded.count(" ") - 1)
    assert density("ab c " * 100_000, automaton) == 0


def test_every_language_is_learned(spark):
    # 250 invented languages, each with letters of its own, and one text longer than all others.
    letters = [chr(0x4E00 + 3 * i) + chr(0x4E01 + 3 * i) + chr(0x4E02 + 3 * i) for i in range(250)]
    rows = [(i, letters[i] * 5, f"l{i}") for i in range(250)]
    languages, matrix = fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert len(languages) == 250
    found = identify(spark.createDataFrame([(i, letters[i][::-1] * (1 if i else 20_000)) for i in range(250)], "doc_id bigint, text string"), languages, matrix)
    assert all(r.lang_pred == f"l{r.doc_id}" for r in found.collect())


def test_language_scores_equal_a_plain_count(spark):
    learned = [(1, "Aba cab", "xx"), (2, "abba", "xx"), (3, "cddc dab", "yy"), (4, "e", "zz")]
    asked = [(10, "abc"), (11, "DAD"), (12, "e be"), (13, "a" * 9000)]
    grams = lambda text: [text.lower()[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]
    counts = {lang: Counter(g for _, text, own in learned if own == lang for g in grams(text)) for _, _, lang in learned}

    def chance(text, lang):
        total = sum(counts[lang].values()) + 0.5 * BUCKETS
        return sum(n * math.log((counts[lang][g] + 0.5) / total) for g, n in Counter(grams(text)).items())

    model = fit_languages(spark.createDataFrame(learned, "doc_id bigint, text string, lang string"))
    found = {r.doc_id: r for r in identify(spark.createDataFrame(asked, "doc_id bigint, text string"), *model).collect()}
    for doc, text in asked:
        chances = {lang: chance(text, lang) for lang in counts}
        best = max(chances, key=chances.get)
        assert found[doc].lang_pred == best
        assert math.isclose(found[doc].score, 1 / sum(math.exp(c - chances[best]) for c in chances.values()), rel_tol=1e-3)
