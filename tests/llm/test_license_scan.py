import pytest

from tessera.llm.license_scan import NOTICES, scan_licenses

# Texts made up for these tests.
FILLER = "the terms of this text are under no version of any known form " * 9


def scan(spark, texts, **options):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in scan_licenses(rows, **options).collect()}


def test_phrases_are_found_at_every_place(spark):
    texts = [
        "cc by cc BY-nc",
        FILLER + "General\nPublic, License. all rights  reserved",
        "rights reserved all general public",
        "ccby cc-bya écc by",
        None,
        "",
    ]
    got = scan(spark, texts, notices={})
    start = len(FILLER.split())
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.score) for _, r in sorted(got.items())] == [
        (5, 2, 0, 2, "cc-by", 1.0),
        (start + 6, 2, start, start + 3, "gpl,reserved", 1.0),
        (5, 0, None, None, "", 0.0),
        (5, 0, None, None, "", 0.0),
        (0, 0, None, None, "", 0.0),
        (0, 0, None, None, "", 0.0),
    ]


def contained(text, notice, containment):
    """Whether some stretch a quarter longer than the notice holds enough of its words, by trying all."""
    words, wanted = text.lower().split(), set(notice.lower().split())
    size = -(-5 * len(notice.split()) // 4)
    best = max(len(wanted & set(words[i : i + size])) for i in range(len(words)))
    return best / len(wanted) if best >= containment * len(wanted) else 0.0


@pytest.mark.parametrize("containment", [0.6, 0.9])
def test_notices_equal_brute_force(spark, containment):
    notices = {
        "a": "you may copy and change this work for any use but not sell it",
        "b": "this work may not be sold",
        "c": "free to copy",
    }
    words = notices["a"].split()
    texts = [
        notices["a"],
        " ".join(reversed(words)),
        " ".join(w for w in words if w not in ("change", "sell")),
        FILLER[:-1] + " " + " ".join(words[:7]) + " really " + " ".join(words[7:]) + " " + FILLER,
        "copy free of to",
        "this may be sold not work " + FILLER,
        *(FILLER[: 7 * i] + " " + notices["b"] for i in range(1, 40)),  # at every place within a block
        " filler ".join(words),
    ]
    got = scan(spark, texts, notices={k: [v] for k, v in notices.items()}, phrases={}, containment=containment)
    for i, text in enumerate(texts):
        shares = {label: contained(text, notice, containment) for label, notice in notices.items()}
        assert got[i].labels == ",".join(label for label, share in shares.items() if share), text
        assert got[i].score == pytest.approx(max(shares.values()))


def test_known_notices_name_their_license(spark):
    texts = [text for several in NOTICES.values() for text in several]
    got = scan(spark, ["Some file. " + text.upper() + ". More words." for text in texts])
    labels = [label for label, several in NOTICES.items() for _ in several]
    assert all(label in got[i].labels.split(",") for i, label in enumerate(labels))


def test_null_ids_repeated_rows_and_other_columns(spark):
    rows = spark.createDataFrame(
        [(None, "cc by", 1, 2), (None, "cc by", 1, 2), (3, "none", 1, 2)], "doc_id long, text string, n_words int, _row int"
    )
    got = sorted((r.doc_id or 0, r.n_base, r.n_words) for r in scan_licenses(rows).collect())
    assert got == [(0, 1, 2), (0, 1, 2), (3, 0, 1)]
    assert scan_licenses(rows.limit(0)).count() == 0


def test_a_template_must_fit_a_block(spark):
    with pytest.raises(ValueError, match="words"):
        scan(spark, ["a"], notices={"long": ["word " * 40]})
