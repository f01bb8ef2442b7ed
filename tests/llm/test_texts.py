import math
import random
import zlib
import textwrap

import pytest

from cargolens.llm import decontamination as dc
from cargolens.llm import language_id, licenses, toxicity

from .data import documents, odd_texts, words

# Made-up languages: syllables of their own.
SYLLABLES = {"xa": ["ka", "lo", "mi", "ster", "vo"], "xb": ["ñu", "que", "ría", "ado", "ta"], "xc": ["sch", "ung", "ö", "keit", "ver"]}


def sentence(rng, lang, n=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(200)]
    profiles = language_id.learn_profiles(documents(spark, [sentence(rng, x) for x in langs] + [None, "no label"], langs=langs + ["xa", None]))
    assert set(profiles) == set(SYLLABLES)
    texts = [sentence(rng, x, 12) for x in langs] + odd_texts()
    got = {r.doc_id: r for r in language_id.identify_languages(documents(spark, texts), profiles).collect()}
    assert sum(got[i].lang_pred == x for i, x in enumerate(langs)) >= 198
    odd = [got[len(langs) + i] for i in range(len(odd_texts()))]
    assert [r.lang_pred == "und" for r in odd] == [not any(c.isalpha() for c in t or "") for t in odd_texts()]
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = language_id.keep_known_languages(documents(spark, texts), profiles)
    assert kept.columns == documents(spark, []).columns and len(langs) <= kept.count() < len(texts)
    assert language_id.identify_languages(documents(spark, []), {}).count() == 0
    assert language_id.identify_languages(documents(spark, ["abc"]), {}).first().lang_pred == "und"


def test_numerals_are_no_letters(spark):
    profiles = {"xa": language_id.SequenceVectors().of("kalomi")}
    got = language_id.identify_languages(documents(spark, ["½ ² Ⅷ", "٣", "kalo Ⅷ"]), profiles).collect()
    assert [r.lang_pred for r in sorted(got)] == ["und", "und", "xa"]


def test_letter_order_matters():
    v = language_id.SequenceVectors()
    assert float(v.of("abcabcabc") @ v.of("cbacbacba")) < 0.5 < float(v.of("abcabcabc") @ v.of("abc abc"))


def test_toxicity_learned_and_folded(spark):
    rng = random.Random(9)
    bad = ["zurkish", "blorny", "grebfoul"]  # made-up insults
    def text(toxic):
        w = words(rng, 40).split()
        for _ in range(3 * toxic):
            w.insert(rng.randrange(len(w)), rng.choice(bad))
        return " ".join(w)
    labels = [int(rng.random() < 0.3) for _ in range(400)]
    rows = spark.createDataFrame([(text(y), y) for y in labels] + [(None, 1), ("x", None)], "text string, toxic int")
    lexicon = toxicity.learn_lexicon(rows)
    fresh = [int(rng.random() < 0.5) for _ in range(100)]
    assert sum((lexicon.score(text(y)) >= 0.7) == y for y in fresh) >= 97
    assert lexicon.score("a ZURK1SH and bl0rny gr3bfoul") >= 0.7  # digits for letters
    assert lexicon.score("a zurkіsh аnd blоrny grebfoul") >= 0.7  # Cyrillic look-alikes
    assert lexicon.score("") == lexicon.score("plain words") < 0.5
    got = {r.doc_id: r.score for r in toxicity.score_texts(documents(spark, odd_texts()), lexicon).collect()}
    assert len(got) == len(odd_texts()) and all(0 <= s < 0.5 for s in got.values())
    assert toxicity.learn_lexicon(rows.limit(0)).weights == {}


def test_exceptions_and_length():
    lexicon = toxicity.Lexicon({" trash ": 4.0, " idio": 5.0}, curve=(-4.0, 1.0, 0.0))
    assert lexicon.features("take out the trash can")[0] == 0
    assert lexicon.features("you trash")[0] == 4 and lexicon.features("idiotic!")[0] == 5
    short, long = lexicon.features("you trash")[1], lexicon.features("you trash " + "word " * 500)[1]
    assert short > 5 * long and math.isclose(lexicon.score("fine"), 1 / (1 + math.exp(4)))


def test_overlapping_exceptions_hide_terms():
    lexicon = toxicity.Lexicon({" trash ": 4.0, " can ": 3.0, " bin ": 1.0}, ("trash can", "can bin"))
    assert lexicon.features("trash can bin")[0] == 0 and lexicon.features("trash can bin can trash")[0] == 7


def test_rare_toxic_texts_and_harmless_phrases(spark):
    rng = random.Random(12)
    # Made-up insult "zurkish", harmless in "zurkish tea".
    learned = lambda toxic, clean, **sizes: toxicity.learn_lexicon(spark.createDataFrame(
        [(f"{words(rng, 30)} zurkish {words(rng, 5)}", 1) for _ in range(toxic)]
        + [(f"{words(rng, 30)} {'zurkish tea' if i % 16 == 0 and clean < 1000 else ''} {words(rng, 5)}", 0) for i in range(clean)],
        "text string, toxic int"), **sizes)
    rare = learned(30, 3000, training_texts=1000)  # a sixth of the clean texts, all toxic ones
    assert " zurkish " in rare.weights and rare.score("plain words") < 0.05 and rare.score("you zurkish fool") >= 0.7
    lexicon = learned(300, 300)
    assert "zurkish tea" in lexicon.exceptions and lexicon.score("you zurkish fool") >= 0.7
    assert lexicon.score("a cup of zurkish tea") == lexicon.score("a cup of green tea") < 0.1


def test_scores_of_a_folder(spark, tmp_path):
    rng = random.Random(13)
    labels = [int(rng.random() < 0.3) for _ in range(300)]
    texts = [words(rng, 30) + " zurkish" * y for y in labels] + odd_texts()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    # Labels of the held-out third are turned round: nothing may be learned from them.
    held_out = [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(len(texts))]
    given = [(i, 1 - y if held_out[i] else y) for i, y in enumerate(labels)] + [(None, 1), (5000, 1)]
    spark.createDataFrame(given, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = sorted(toxicity.document_toxicity(spark, str(tmp_path)).collect())
    assert [r.held_out for r in got] == held_out
    assert [r.predicted for r in got] == labels + [0] * len(odd_texts())
    assert all(r.predicted == (r.score >= 0.7) for r in got)


QUESTION = "On Monday the baker Anna sells 12 loaves for 3 dollars each and 12 rolls, how much does Anna earn by noon?"


def test_questions_with_other_numbers_and_names(spark):
    rng = random.Random(2)
    benchmark = spark.createDataFrame([(7, QUESTION), (8, words(rng, 40)), (9, None), (10, "")], "item_id long, text string")
    changed = QUESTION.replace("12", "250").replace("Anna", "Omar").replace(" 3 ", " 4.5 ")
    mixed = QUESTION.replace("12 loaves", "11 loaves").replace("Anna earn", "Omar earn").replace("12 rolls", "31 rolls")
    filler = words(rng, 60)
    texts = [QUESTION, f"{filler}. {changed} {filler}", f"{filler} {mixed}", filler, QUESTION[:40] + filler] + odd_texts()
    found = {(r.doc_id, r.item_id): r for r in dc.find_benchmark_items(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 7), (1, 7)}
    assert found[0, 7].coverage == 1.0 and found[1, 7].agreement == 1.0
    kept = dc.without_benchmark_items(documents(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(2, len(texts))) and kept.columns == documents(spark, []).columns
    assert dc.find_benchmark_items(documents(spark, []), benchmark).count() == 0
    assert dc.find_benchmark_items(documents(spark, texts), benchmark.limit(0)).count() == 0


def items_found(spark, texts, items):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in dc.find_benchmark_items(documents(spark, texts), benchmark).collect()}


def test_several_versions_of_a_question_in_one_text(spark):
    filler = words(random.Random(4), 60)
    changed = QUESTION.replace("12", "250").replace("Anna", "Omar").replace(" 3 ", " 4.5 ")
    longer = [q.replace("by noon", "in all by noon") for q in (changed, changed.replace("250", "70").replace("Omar", "Lena"))]
    split = QUESTION.replace("each and", f"each {filler} and")
    texts = [f"{QUESTION} {filler}. {changed}", f"{QUESTION} {changed}", f"{filler}. {longer[0]} {longer[1]}", split]
    assert items_found(spark, texts, [QUESTION]) == {(0, 0), (1, 0), (2, 0), (3, 0)}


def test_windows_of_long_texts_do_not_depend_on_blocks(monkeypatch):
    rng = random.Random(5)
    filler = words(rng, 900)
    texts = [" ".join(filler.split()[:n]) + f" {QUESTION} {filler}" for n in range(0, 900, 60)]
    passing = dc.np.ones(1 << dc.FILTER_BITS, bool)

    def windows(text, block):
        monkeypatch.setattr(dc, "BLOCK_BYTES", block)
        batch = dc.pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
        rows = [r for b in dc._document_windows([batch], [0, 1, 5], passing) for r in b.to_pylist()]
        return sorted(rows, key=lambda r: (r["kind"], r["at"]))

    monkeypatch.setattr(dc, "OVERLAP_BYTES", 300)
    for text in texts:
        assert windows(text, 700) == windows(text, 10**9)


def test_names_that_open_sentences(spark):
    question = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?"
    filler = words(random.Random(4), 60)
    texts = [f"{filler}. {question.replace('Tom', 'Lena')} {filler}", f"{filler} {question.replace('Tom', 'Omar').replace('5', '8')}",
             "Lena has 5 apples. Omar buys 3 more. How many apples does Anna have?"]
    assert items_found(spark, texts, [question]) == {(0, 0), (1, 0)}
    opener = "Apples cost 3 dollars at the market near the old town hall today"
    assert items_found(spark, [f"{filler} {opener.lower()} {filler}"], [opener]) == {(0, 0)}


def test_short_questions_and_questions_full_of_numbers(spark):
    filler = words(random.Random(4), 60)
    sums = "Compute 12 + 7 - 3 * 4 + 18 / 6 - 5 * 2 + 44 - 9 and then 31 - 8 + 6 * 3"
    short = "What is 7 times 8?"
    repeated = "Say 1 2 3 4 5 6 7 8 and clap your hands now. " * 3
    texts = [f"{filler} {q} {filler}" for q in (sums, short, repeated, sums.replace("1", "2"), short.replace("8", "9"), "word")]
    assert items_found(spark, texts, [sums, short, repeated, "word"]) == {(0, 0), (1, 1), (2, 2)}


@pytest.mark.parametrize("line, name", [
    ("Released under the MIT License.", "MIT"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("You need a driving license to rent one of our cars in town.", None)])
def test_license_lines(line, name):
    found = licenses.LicenseMatcher(licenses.TEMPLATES).best(line)
    assert (found and found[0]) == name


@pytest.mark.parametrize("line, name", [
    ("This work is licensed under CC BY 3.0.", "CC-BY-3.0"),
    ("Licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-3.0"),
    ("Licensed under the Apache License, Version 1.1.", "Apache-1.1"),
    ("Licensed under the GNU General Public License.", "GPL"),
    ("This work is licensed under the GNU General Public License. 3 files are missing.", "GPL"),
    ("Released under the GPL version 3.", "GPL-3.0"), ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
])
def test_versions_are_those_stated(line, name):
    assert licenses.LicenseMatcher(licenses.TEMPLATES).best(line).license == name


def test_license_blocks_of_documents(spark):
    mit = licenses.TEMPLATES["MIT"].split("\n")[2]
    texts = [f"some text\n{mit.replace('obtaining', 'getting')}\nmore text", "no notice", *odd_texts()]
    rows = licenses.find_licenses(documents(spark, texts)).collect()
    assert [(r.doc_id, r.license, r.differing_words) for r in rows] == [(0, "MIT", 1)]
    assert rows[0].saved > 0.5


def test_notices_inside_text_and_wrapped():
    matcher = licenses.LicenseMatcher(licenses.TEMPLATES)
    prose = words(random.Random(8), 150)
    names = lambda text: [n.license for n in matcher.notices(text)]
    assert names(f"{prose} our tool is released under the MIT License and {prose}") == ["MIT"]
    assert names(f"{prose} code is licensed under the Apache License, Version 2.0, {prose} texts are licensed under CC BY 4.0 {prose}") == ["Apache-2.0", "CC-BY-4.0"]
    assert names("The bar is licensed under the terms of the city council, and a driving license is needed.") == []
    for name in ("MIT", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "LGPL-2.1", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "ISC"):
        notice = licenses.TEMPLATES[name].split("\n", 1 if name == "ISC" else 2)[-1]
        wrapped = "\n\n".join(textwrap.fill(part, 70) for part in notice.split("\n"))
        found = matcher.notices(f"{prose}\n{wrapped}\n{prose}")
        assert [(n.license, n.differing_words) for n in found] == [(name, 0)]
        assert found[0].words == len(licenses._WORDS.findall(notice))


def test_rare_languages_and_no_labels(spark):
    rng = random.Random(12)
    langs = ["xa"] * 300 + ["xb"] * 3
    docs = documents(spark, [sentence(rng, x) for x in langs], langs=langs)
    assert set(language_id.learn_profiles(docs, training_texts=1)) == {"xa", "xb"}
    kept = language_id.keep_known_languages(documents(spark, ["some words", "12 !!", None]), {})
    assert [r.doc_id for r in kept.collect()] == [0]
