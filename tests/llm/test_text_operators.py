"""Text operators against plain Python on small tables; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from mercato.llm.decontaminate import contaminated, without_benchmark
from mercato.llm.line_windows import without_repeated_lines
from mercato.llm.mixing import mixing_rates
from mercato.llm.ngram_join import prefix_length, similar_documents
from mercato.llm.personal_data import PATTERNS, personal_data
from mercato.llm.quality import held_out, score_quality

# "content", "words", "lines", "row" and the like are also names inside the operators.
SCHEMA = "doc_id long, text string, content string, words int, lines int, key int, row int, n_links int, spans int, stats int"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2, 3, 4, 5, 6, 7) for i, t in rows], SCHEMA)


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


ODD = [(None, None), (None, "a text without an id but with some words"), (900, None), (901, ""), (902, " .,\n\n !"), (903, "one"),
       (904, "one"), (905, "short text"), (905, "short text"), (906, "ß ÄÖÜ 漢字 \U0001f600"), (907, "the " * 3000)]


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(1)
    rows = list(ODD)
    for group in range(8):
        base = prose(rng, rng.choice([8, 60, 300]))
        for copy in range(rng.choice([1, 2, 9])):
            words = list(base)
            for _ in range(copy % 4):
                words[rng.randrange(len(words))] = "changed"
            rows.append((group * 20 + copy, " ".join(words)))
    sets = [shingle_set(t) for _, t in rows]
    links = [{j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]

    def smallest(i):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        return min((rows[k][0] for k in seen if rows[k][0] is not None), default=None)

    want = Counter((rows[i][0], len(links[i]), smallest(i)) for i in range(len(rows)))
    got = Counter((r.doc_id, r.n_links, r.class_id) for r in similar_documents(docs_of(spark, rows)).collect())
    assert got == want


def test_prefixes_shorten_until_the_recall_is_met():
    assert prefix_length(0.8, 20, 0.995) == 6
    assert prefix_length(0.8, 20, 0.9999) < 6 < prefix_length(0.95, 20, 0.995)


def test_repeated_windows_keep_their_first_occurrence(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb\nq"), (4, "b\nc\nd"), (5, "r\nr\nr\nr\nr"), (6, "\n\n\n\n"), (7, None),
            (8, " b \nc\nd\nz"), (9, "")]
    got = {r.doc_id: r.text for r in without_repeated_lines(docs_of(spark, rows)).collect()}
    # 4 repeats a passage of 1 as a whole and goes; 5 repeats itself beyond its first window.
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb\nq", 5: "r\nr\nr", 6: "\n\n\n\n", 7: None, 8: "z", 9: ""}


def test_quality_is_learnt_from_texts_and_holds_on_unseen_labels(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(prose(rng, 80)).capitalize() + "." if i % 4 else "!! ".join(prose(rng, 80)).upper()) for i in range(400)]
    docs = docs_of(spark, rows + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows] + [(900, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    unseen = [r for i, r in got.items() if r.held_out and i is not None and i < 400]
    assert len(unseen) > 40 and all(r.predicted == int(r.doc_id % 4 > 0) for r in unseen)
    assert all(0 <= r.score <= 1 for r in got.values())
    learnt = labels.where(~held_out(labels.doc_id))
    assert {r.doc_id: r.score for r in score_quality(docs, learnt).collect()} == {i: r.score for i, r in got.items()}
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_equals_the_plain_patterns(spark):
    # Made-up addresses and numbers, some of them broken on purpose.
    pieces = ["a.b@c.de", "x@y", "_z@q.com_w@r.org", "é@a.bc", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "4111111111111111 4111111111111111", "+1 (555) 010-9999", "+49 30", "+1+2 345 678 901", "0" * 40,
              " ", ", ", "\U0001f600", "card ", "mail: ", "12", "."]
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(1, 12)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "a" * 100_000 + "@"), (903, "1." * 30_000), (904, "pay to DE89 3704 0044 0532 0130 00 or DE88370400440532013000")]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    holds = {"email": lambda m, d: True, "ip": lambda m, d: all(int(x) <= 255 for x in m.split(".")),
             "card": lambda m, d: 13 <= len(d) <= 19 and luhn(d), "phone": lambda m, d: 9 <= len(d) <= 15}
    got = {r.doc_id: r.spans for r in personal_data(docs_of(spark, rows)).collect()}
    for i, text in rows:
        if i == 902:  # the plain pattern takes too long here
            assert got[i] == []
            continue
        want = [(k, m.start(), m.end(), m[0]) for k, p in patterns.items() for m in re.finditer(p, text or "")
                if holds[k](m[0], re.sub("[^0-9]", "", m[0]))]
        assert [(s.kind, s.start, s.end, s.text) for s in got[i] if s.kind in patterns] == want, text
    assert [s.text for s in got[904] if s.kind == "iban"] == ["DE89 3704 0044 0532 0130 00"]
    assert list(PATTERNS)[:4] == list(patterns)


def test_mixing_meets_the_targets(spark):
    rng = random.Random(4)
    words = {"cooking": prose(rng, 50), "sailing": prose(rng, 50)}
    rows = [(i, " ".join(rng.choice(words["cooking" if i % 5 else "sailing"]) for _ in range(40))) for i in range(200)]
    labelled = spark.createDataFrame([(i, "cooking" if i % 5 else "sailing") for i in range(0, 200, 3)] + [(None, "cooking"), (7, None)],
                                     "doc_id long, domain string")
    rates = mixing_rates(docs_of(spark, rows), labelled, {"cooking": 1.0, "sailing": 1.0}, least_rate=1.0).collect()
    read = {d: sum(r.tokens * r.rate * r[f"in_{d}"] for r in rates) for d in words}
    assert len(rates) == 200 and abs(read["cooking"] / read["sailing"] - 1) < 0.01
    assert all(r.rate >= 1 and abs(r.copies - r.rate) < 1 for r in rates)
    odd = mixing_rates(docs_of(spark, ODD), labelled, {"cooking": 3.0, "sailing": 1.0}).collect()
    assert len(odd) == len({i for i, _ in ODD})


def test_the_mixed_corpus_has_the_target_shares(spark, monkeypatch):
    rng = random.Random(11)
    sizes = {"en": 100, "de": 200, "es": 50, "fr": 50}
    vocabulary = {language: prose(rng, 40) for language in sizes}
    languages = [language for language, n in sizes.items() for _ in range(n)]
    rows = [(i, " ".join(rng.choices(vocabulary[language], k=100))) for i, language in enumerate(languages)]
    labelled = spark.createDataFrame(list(enumerate(languages)), "doc_id long, domain string")
    monkeypatch.setattr(corpus_pipeline, "labelled_languages", lambda *_: labelled)
    mixed = corpus_pipeline.mix_languages(spark, docs_of(spark, rows), "").collect()
    for language, share in corpus_pipeline.LANGUAGE_TARGETS.items():
        assert abs(sum(languages[r.doc_id] == language for r in mixed) / len(mixed) - share) < 0.05
    assert len({(r.doc_id, r.mix_copy) for r in mixed}) == len(mixed) and {r.doc_id for r in mixed} == set(range(400))


def test_reordered_benchmark_items_are_found(spark):
    rng = random.Random(5)
    item, filler = prose(rng, 40), prose(rng, 200)
    rows = [(1, " ".join(filler)), (2, " ".join(filler[:50] + item[20:] + filler[50:60] + item[:20])), (3, " ".join(filler + item[:15])),
            (4, " ".join(item).upper()), *ODD]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (None, "x"), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.coverage) for r in contaminated(docs_of(spark, rows), benchmark).collect()}
    assert found == {(2, 7, 1.0), (4, 7, 1.0)}
    kept = without_benchmark(docs_of(spark, rows), benchmark)
    assert kept.columns == docs_of(spark, rows).columns and kept.count() == len(rows) - 2


@pytest.mark.parametrize("run", [
    lambda d, x: similar_documents(d), lambda d, x: without_repeated_lines(d), lambda d, x: score_quality(d, x("doc_id long, quality int")),
    lambda d, x: personal_data(d), lambda d, x: mixing_rates(d, x("doc_id long, domain string"), {"a": 1.0, "b": 2.0}),
    lambda d, x: contaminated(d, x("item_id long, text string"))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(docs_of(spark, ODD).limit(0), lambda schema: spark.createDataFrame([], schema)).count() == 0
