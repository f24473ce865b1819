"""Tests for licence detection on held-out notices. The notices and copyright holders are made up for the tests."""

import re
from textwrap import fill

import pytest

from statmart.llm.licences import licence_report, scan_licences, train_licence_model
from tests.llm.support import collect_row_counts, make_documents_df
from tests.support import tuples

HELD_OUT_NOTICES = {
    "This library is provided under the MIT License.": "MIT",
    "PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, TO ANY PERSON OBTAINING A COPY OF THIS CODE": "MIT",
    "// Copyright 2031 Alder Ants. Licensed under the Apache License, Version 2.0": "Apache",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Our code is released under the GNU General Public License version 2.": "GPL",
    "Our code is released under the GNU Lesser General Public License version 3.": "LGPL",
    "The server is distributed under the GNU Affero General Public License.": "AGPL",
    "Photos are licensed under CC BY 4.0.": "CC-BY",
    "Content is available under CC BY-SA 4.0 unless otherwise noted.": "CC-BY-SA",
    "Shared under CC BY-NC 4.0": "CC-BY-NC",
    "© 2031 Brook Bees Ltd. All Rights Reserved.": "proprietary",
    "She renewed her fishing license in the capital.": "unknown",
    "The table was reserved, and all went right.": "unknown",
    "Er kam mit dem Zug.": "unknown",
    "Licensed under the Dune Ducks Research License, Version 7.": "unknown",
    "A gnu met the general in public.": "unknown",
}
LICENCE_HEADERS = {
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction',
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "Apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License.",
    "MPL": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
    "General Public License as published by the Free Software Foundation",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(spark)


def test_classifies_held_out_notices(spark, model):
    predictions = tuples(
        scan_licences(
            make_documents_df(spark, list(enumerate(HELD_OUT_NOTICES))), model
        ),
        "doc_id",
        "licence",
    )
    assert {
        text: licence
        for text, (_, licence) in zip(HELD_OUT_NOTICES, predictions, strict=True)
    } == HELD_OUT_NOTICES


def test_classifies_every_paragraph_and_keeps_only_confirmed_notices(
    spark, model, nothing_broadcast
):
    lines = [
        "Released under the MIT License.",
        "",
        "All rights reserved.",
        "Released as is, the ISC License applies",
    ]
    text = "filler\n" * 5_000 + "\n".join(lines)
    [row] = scan_licences(make_documents_df(spark, [(1, text)]), model).collect()
    assert [
        (notice.paragraph, notice.family, notice.containment) for notice in row.notices
    ] == [
        (5_000, "MIT", 1),
        (5_002, "proprietary", 1),
    ]
    assert row.n_unconfirmed == 1


def test_detects_hard_wrapped_headers_once_at_any_width(spark, model):
    wrapped_headers = [
        (
            family,
            fill(
                header,
                width,
                initial_indent=prefix,
                subsequent_indent=prefix,
                break_long_words=False,
            ),
        )
        for family, header in LICENCE_HEADERS.items()
        for width, prefix in [(1, ""), (20, ""), (40, " * "), (72, ""), (79, "# ")]
    ]
    result_df = scan_licences(
        make_documents_df(
            spark, [(n, text) for n, (_, text) in enumerate(wrapped_headers)]
        ),
        model,
    )
    assert tuples(result_df, "doc_id", "licence", "notices.family") == [
        (n, family, [family]) for n, (family, _) in enumerate(wrapped_headers)
    ]


def test_adjacent_notices_are_not_merged_and_blank_line_ends_notice(spark, model):
    isc_header = fill(LICENCE_HEADERS["ISC"], 72)
    text = f"Photos are licensed under CC BY 4.0.\nThis work is licensed under the MIT License.\n{isc_header}\n{isc_header}"
    result_df = scan_licences(
        make_documents_df(spark, [(1, text), (2, isc_header.replace("\n", "\n\n"))]),
        model,
    )
    assert tuples(result_df, "doc_id", "notices.paragraph", "notices.family") == [
        (1, [0, 1, 2, 5], ["CC-BY", "MIT", "ISC", "ISC"]),
        (2, [], []),
    ]


def test_handles_edge_cases_and_empty_input(model, odd, empty, capsys):
    result_df = scan_licences(odd, model)
    assert collect_row_counts(result_df, "licence", "n_unconfirmed") == {
        ("unknown", 0): odd.count() - 1
    }
    assert scan_licences(empty, model).collect() == []
    result_df.explain()
    assert not re.search("Python|Arrow|NestedLoop", capsys.readouterr().out)


def test_report_detects_licences_without_false_positives(with_inputs):
    family_by_marker = {
        "MIT License": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "CC BY": "CC-BY-NC",
        "All rights": "proprietary",
    }
    rows = list(with_inputs(licence_report).itertuples())
    for row in rows:
        assert row.licence == next(
            (
                family
                for marker, family in family_by_marker.items()
                if marker in row.text
            ),
            "unknown",
        )
    assert {row.licence for row in rows} == {*family_by_marker.values(), "unknown"}
