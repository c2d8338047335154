"""Tests for licence detection. The copyright holders and modified licences are synthetic."""

import textwrap

from shiftledger.llm import queries
from shiftledger.llm.known_licences import FULL_TEXTS, get_known_licence_texts
from shiftledger.llm.licences import scan_licences
from tests.building import row_multiset, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    add_conflicting_columns,
)

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def test_detects_known_licences_regardless_of_line_wrapping(spark):
    cases = [(licence, text) for licence, _, text in get_known_licence_texts()]
    for licence, text in FULL_TEXTS.items():
        paragraphs = text.replace(".\n", ".\n\n").split("\n\n")
        wrappers = [
            textwrap.TextWrapper(width, break_long_words=False)
            for width in range(20, 100, 3)
        ]
        cases += [
            (licence, "\n".join(map(wrapper.fill, paragraphs))) for wrapper in wrappers
        ]
    actual = collect_by_id(
        scan_licences(make_documents(spark, [text for _, text in cases])), "licence"
    )
    assert actual == {doc_id: licence for doc_id, (licence, _) in enumerate(cases)}


def test_matching_ignores_formatting_but_not_wording_changes(spark):
    cases = {
        f"MIT License\n\nCopyright (c) 2021 Ada Example\n\n{MIT}": "MIT",
        f"© Example Ltd.\r\n{MIT.upper().replace('LICENSE', '-LICENCE')}": "MIT",
        textwrap.indent(f"Copyright 1999-2004 Example\n{MIT}", " * ").replace(
            '"', "”"
        ): "MIT",
        f"(C) 2020 Example.\nAll rights reserved.\n\n{BSD.replace('HOLDER', 'OWNER')}": "BSD-3-Clause",
        BSD.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("3.", "c)")
        .replace(" and ", " & "): "BSD-3-Clause",
        MIT.replace("free of charge", "for a fee"): None,
        f"{MIT} Not for use on Sundays.": None,
        "Copyright 2020 Example": None,
    }
    assert collect_by_id(
        scan_licences(make_documents(spark, cases)), "licence"
    ) == dict(enumerate(cases.values()))


def test_embedded_notices_resolve_to_strictest_terms(spark):
    notices = "released under the MIT licence\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License."
    texts = [
        f"{generate_text(1, 100_000)}\n{notices}",
        "It is not licensed under the MIT License.",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        scan_licences(make_documents(spark, texts)), "licence", "licences", "terms"
    )
    assert actual.pop(0) == (None, ["CC-BY-NC-4.0", "MIT"], "non-commercial")
    assert list(actual.values()) == [(None, [], None)] * (len(texts) - 1)


def test_handles_custom_catalogue_and_duplicate_rows(spark):
    entries = [
        ("B", "permissive", "Use it."),
        ("A", "secret", "USE IT"),
        ("C", None, None),
        (None, None, "other"),
    ]
    catalogue = table(spark, entries * 2, "licence string, terms string, text string")
    docs = table(
        spark,
        [(1, "use it"), (1, "Use it!"), (1, "other"), (None, None)],
        "doc_id long, text string",
    )
    actual = scan_licences(
        add_conflicting_columns(docs, "digest", "licence", "lines"), catalogue
    )
    assert row_multiset(actual, "doc_id", "licence", "terms") == {
        (1, "A", "secret"): 1,
        (1, None, None): 1,
        (None,) * 3: 1,
    }
    assert scan_licences(make_documents(spark, [])).isEmpty()


def test_document_licences_query_detects_notices(spark, small_tables):
    texts = collect_by_id(
        queries.read_corpus_table(spark, small_tables, "documents"), "text"
    )
    licence_by_text = {
        text.lower(): licence for licence, _, text in get_known_licence_texts()
    }
    notices = {
        doc_id: licence_by_text.keys() & text.lower().split("\n")
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: sorted({licence_by_text[line] for line in lines})
        for doc_id, lines in notices.items()
    }
    assert (
        any(expected.values())
        and collect_by_id(queries.document_licences(spark, small_tables), "licences")
        == expected
    )
