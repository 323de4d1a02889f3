from __future__ import annotations

from random import Random

from headroom.llm.licenses import NOTICES, NoticeFinder, scan_licenses
from headroom.llm.queries import license_notices
from headroom.llm.queries_sql import EXACT_NOTICES_SQL
from tests.comparing import assert_same_rows, collect_sorted, run_sql
from tests.llm.corpora import make_corpus, make_document_rows, edge_case_rows, prose


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_seeded_search_matches_brute_force_over_all_word_spans():
    rng = Random(1)
    for phrase in list(NOTICES) * 12:
        # The notices are corrupted on purpose.
        chars = list(phrase)
        for _ in range(rng.randint(0, len(phrase) // 10 + 1)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", " ", "é"])
        tokens = f"ko {''.join(chars)} a lu".split()
        spans = (
            " ".join(tokens[start:end])
            for end in range(len(tokens) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(span, phrase) for span in spans)
        _, matches = NoticeFinder({phrase: "label"}, 10)(" ".join(tokens).encode())
        assert [notice[-1] for notice in matches] == (
            [min_distance] if min_distance <= len(phrase) // 10 else []
        )


def test_span_offsets_refer_to_original_text(spark):
    # The misspellings are deliberate.
    text = "Über \U0001f600: the GNU Genral  Public-Licence; (MIT\nLicense), permit licenses, cc bye"
    (row,) = scan_licenses(make_corpus(spark, make_document_rows([text]))).collect()
    assert [
        (text[notice.start : notice.end], notice.first_word, notice.label, notice.edits)
        for notice in row.notices
    ] == [
        ("GNU Genral  Public-Licence", 3, "gpl", 2),
        ("MIT\nLicense", 7, "mit", 0),
    ]
    assert (row.n_words, row.key) == (13, "mine")


def test_report_separates_exact_and_fuzzy_matches(spark):
    texts = [
        "CC BY-NC, cc_by; MIT license",
        "apache licence",
        None,
        f"{prose(50_000, 1)} Apache License",
    ]
    assert collect_sorted(
        license_notices(
            spark, {"documents": make_corpus(spark, make_document_rows(texts))}
        )
    ) == [
        (0, 7, 3, 0, 5, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (1, 2, 0, None, None, "", "apache", 1 - 1 / 14),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 50_002, 1, 50_000, 50_000, "apache", "apache", 1.0),
    ]


def test_edge_case_rows_and_empty_corpus_have_no_notices(spark):
    assert collect_sorted(
        scan_licenses(make_corpus(spark, edge_case_rows())), "notices"
    ) == [([],)] * len(edge_case_rows())
    assert scan_licenses(make_corpus(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, sample_data):
    folder = sample_data / "sf0.01"
    assert_same_rows(
        license_notices(spark, folder).drop("labels", "score"),
        run_sql(folder, EXACT_NOTICES_SQL),
    )
