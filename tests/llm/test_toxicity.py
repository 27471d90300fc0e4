"""Tests for fuzzy term matching, quotation handling and held-out toxicity prediction. All insults are synthetic."""

import time
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from meterhouse.llm.fuzzy_lexicon import FuzzyLexicon, max_edit_distance
from meterhouse.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from meterhouse.llm.toxic_terms import HitFinder, Lexicon, Term
from meterhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from meterhouse.sources.datasets import read_input
from meterhouse.sources.frames import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.brute_force import edit_distance
from tests.llm.corpus import make_numbered_documents, prose


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def find_lexicon_hits(text: str, *terms: str) -> list[tuple]:
    return HitFinder(Lexicon(dict.fromkeys(terms, Term()))).hits(pa.array([text]))[0]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on 20 distinct insults, 20 duplicates of another, and clean texts including one lookalike word."""
    insults = [
        f"{['idiot', 'worthless'][seed % 2]} {prose(seed)}" for seed in range(20)
    ]
    toxic = [*insults, *[f"idiot {prose(999)}"] * 20]
    clean = ["an idiom", *map(prose, range(100))]
    label_rows = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic) + len(clean))
    ]
    return fit_toxicity(
        make_numbered_documents(spark, [*toxic, *clean]), labels(spark, label_rows)
    )


def test_automaton_matches_brute_force_edit_distance():
    rng = Random(0)
    terms = {"".join(rng.choices("abc", k=rng.randint(1, 11))) for _ in range(40)}
    lexicon = FuzzyLexicon(terms)
    for word in (
        "".join(rng.choices("abcé", [4, 4, 4, 1], k=rng.randint(0, 12)))
        for _ in range(1500)
    ):
        distances = [(edit_distance(word, term), term) for term in terms]
        candidates = [
            (edits, term)
            for edits, term in distances
            if edits <= max_edit_distance(term)
        ]
        candidates += [
            (edits, term)
            for edits, term in distances
            if edits == 1 and sorted(word) == sorted(term)
        ]
        assert lexicon.nearest(word) == min(candidates, default=None)


@pytest.mark.parametrize("terms", [[], ["ab", "abcab", "bacbacbac", "cab*", "cc"]])
def test_vectorized_matching_agrees_with_per_word_lookup(terms):
    rng, lexicon = Random(1), FuzzyLexicon(terms)
    words = [
        "".join(rng.choices("abcé", [4, 4, 4, 1], k=rng.randint(1, 14)))
        for _ in range(5000)
    ]
    words += ["bacbacbac" + "a" * suffix_length for suffix_length in range(5)]
    lengths = np.array(list(map(len, words)))
    code_points = np.array(list(map(ord, "".join(words))))
    accepted = lexicon.accepts(
        code_points, lengths.cumsum() - lengths, lengths.cumsum()
    )
    assert accepted.tolist() == [lexicon.nearest(word) is not None for word in words]


def test_hits_are_independent_of_batching():
    texts = ["idiot", "", "  ", "no\u00a0İDIOT\x00", "clean", "id!ot idiot", " idoit\n"]
    hits = HitFinder(Lexicon({"idiot": Term()})).hits(pa.array(texts)[1:])
    assert hits == [find_lexicon_hits(text, "idiot") for text in texts[1:]] and list(
        map(len, hits)
    ) == [0, 0, 1, 0, 2, 1]


@pytest.mark.parametrize(
    ("text", "abuse"),
    [
        ("You are an idiot.", 1.0),
        ("I said you are an idiot", 1.0),
        ('The "expert" is an idiot and no "doctor".', 1.0),
        ("It's an idiot's plan", 1.0),
        ("He said one two three four five six idiot", 1.0),
        ("The word idiot is old.", 0.5),
        ("The sign read “what an idiot” in red.", 0.3),
        ('She wrote: "you idiot", and left.', 0.0),
        ("Look at this\n> one two three four five six seven idiot\nHow rude.", 0.3),
        ("> a fair point\nNo, idiot", 1.0),
    ],
)
def test_context_window_distinguishes_quotation_from_abuse(text, abuse):
    start = text.index("idiot")
    assert find_lexicon_hits(text, "idiot") == [
        (start, start + 5, "idiot", 0, 1.0, abuse)
    ]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("idoit, 1diot", [("idoit", "idiot"), ("1diot", "idiot")]),
        ("id!ot (id*ot)", [("id!ot", "idiot"), ("id*ot", "idiot")]),
        (
            "IDIOOOOT i\u200bd\u200biot",
            [("IDIOOOOT", "idiot"), ("i\u200bd\u200biot", "idiot")],
        ),
        ("\u0456d\u0456\u043et", [("\u0456d\u0456\u043et", "idiot")]),
        ("a$$ asssss", [("a$$", "ass"), ("asssss", "ass")]),
        ("Stop!idiot!now @idiot", [("idiot", "idiot"), ("idiot", "idiot")]),
        (
            "moron morons m0ronic",
            [("moron", "moron"), ("morons", "moron*"), ("m0ronic", "moron*")],
        ),
        ("455 as ask assess oxymoron morose 1di0m", []),
    ],
)
def test_matches_obfuscated_and_suffixed_terms(text, found):
    hits = find_lexicon_hits(text, "idiot", "ass", "moron", "moron*")
    assert [(text[start:end], term) for start, end, term, *_ in hits] == found


@pytest.mark.parametrize(
    ("term", "spellings"),
    [
        ("idiot", ["ydiot", "diot", "diiot", "xidiot"]),
        ("shit", ["sh*t", "sh@t"]),
        ("jerk", ["jrek", "ejrk"]),
        ("moron*", ["m*rons", "moro*ic", "mroonic"]),
        ("worthless", ["w*rthless", "vorthles"]),
    ],
)
def test_matches_misspelled_first_letters_short_terms_and_stems(term, spellings):
    # The misspellings are synthetic.
    text = " ".join([*spellings, "shot", "perk", "morose"])
    hits = find_lexicon_hits(text, "idiot", "shit", "jerk", "moron*", "worthless")
    assert [(text[start:end], hit_term) for start, end, hit_term, *_ in hits] == [
        (word, term) for word in spellings
    ]


def test_ignores_allowlisted_word_with_different_first_letter():
    finder = HitFinder(Lexicon({"trash": Term()}, innocent=frozenset({"crash"})))
    assert list(map(len, finder.hits(pa.array(["crash", "yrash"])))) == [0, 1]


def test_lookalike_word_downweights_typos_but_not_obfuscations(spark, model):
    # The misspellings are synthetic.
    docs_df = make_numbered_documents(spark, ["1diot", "id*ot", "idiooot", "idios"])
    scored_rows = sorted(
        score_toxicity(docs_df, ToxicityModel(model.lexicon)).collect()
    )
    weight = model.lexicon.terms["idiot"].weight
    assert [row.hits[0].weight / weight for row in scored_rows] == pytest.approx(
        [0.8, 0.8, 0.8, 0.2]
    )


def test_rejects_unmatchable_multi_word_term():
    with pytest.raises(ValueError, match="one word"):
        Lexicon({"shut up": Term()})


@pytest.mark.parametrize("filler", ["“", " '.", "!", "$", "a*"])
def test_scans_long_punctuation_runs_in_linear_time(filler):
    """A quadratic implementation would take minutes on each of these inputs."""
    start_time = time.monotonic()
    assert (
        len(
            find_lexicon_hits(
                f"a{filler * 200_000}\n idiot {filler * 200_000}", "idiot"
            )
        )
        == 1
    )
    assert time.monotonic() - start_time < 20


def test_learns_stem_from_rare_forms_but_not_from_single_frequent_word(spark):
    forms = [f"cretin{suffix}" for suffix in ("s", "ous", "ism", "ish", "ly", "ise")]
    texts = [
        *(f"{form} worthless {prose(seed, 8)}" for seed, form in enumerate(forms)),
        *map(prose, range(40)),
    ]
    label_rows = [(doc_id, int(doc_id < len(forms))) for doc_id in range(len(texts))]
    finder = HitFinder(
        fit_toxicity(
            make_numbered_documents(spark, texts), labels(spark, label_rows)
        ).lexicon
    )
    assert list(
        map(len, finder.hits(pa.array(["cretinoid", "worthless", "worthwhile"])))
    ) == [1, 1, 0]


def test_duplicate_documents_do_not_add_lexicon_terms(model):
    assert set(model.lexicon.terms) == {
        "idiot",
        "worthless",
    } and model.lexicon.innocent == {"idiom"}


def test_flags_misspelled_abuse_but_not_quotations_or_lookalikes(spark, model):
    toxic = [
        "You IDIOT!",
        "you idi0t, w0rthles idiiot",
        f"{prose(7, 30_000)} worthless",
    ]
    clean = ['He wrote "idiot" there.', "idiom idiom idiom", "a patriot", ""]
    scores = [
        row.score
        for row in sorted(
            score_toxicity(
                make_numbered_documents(spark, [*toxic, *clean]), model
            ).collect()
        )
    ]
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [True] * len(toxic) + [
        False
    ] * len(clean)


def test_handles_edge_case_documents_and_labels(spark, awkward_docs, awkward_rows):
    fitted_model = fit_toxicity(
        awkward_docs,
        labels(spark, [(1, 1), (2, 0), (6, 1), (6, 0), (None, 1), (8, None), (999, 1)]),
    )
    scored_df = score_toxicity(awkward_docs, fitted_model)
    assert not fitted_model.lexicon.terms
    expected = [(doc_id, True) for doc_id, _ in awkward_rows]
    assert_same_rows(scored_df.selectExpr("doc_id", "score BETWEEN 0 AND 1"), expected)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = toxicity_scores(spark, sample_dir).collect()
    labels_df = read_input(spark, sample_dir, "labels")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    label_by_id = dict(labels_df.select("doc_id", "toxic").collect())
    outcomes = [
        (label_by_id[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in label_by_id
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives > false_negatives and false_positives <= true_positives / 4

    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_input(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)
