"""Labelled training paragraphs for the licence classifier. Each family's paragraphs also serve as its templates."""

UNKNOWN = "unknown"

# Common phrasings that grant a licence, followed by phrasings that only mention one.
_GRANT_TEMPLATES = (
    "Under {}.",
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is published under {}; see the LICENSE file for details.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {}.",
    "Copyright the authors. All rights reserved. Licensed under {}.",
)
_MENTION_TEMPLATES = (
    "The article compares {} with its alternatives.",
    "What is {}, and why do people argue about it?",
    "Lawyers have discussed the history of {} for years.",
)

# Common licence names by family.
_LICENCE_NAMES = {
    "MIT": ("the MIT License", "the MIT licence", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache Software License",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the 2-clause BSD license",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License",),
    "MPL": ("the Mozilla Public License, v. 2.0", "the MPL 2.0"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License v2",
        "the GNU GPL",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License, version 3",
        "the GNU Lesser General Public License v2.1",
        "the GNU LGPL",
        "LGPLv3",
    ),
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPLv3",
    ),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-SA": (
        "the Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
    UNKNOWN: (
        "the terms below",
        "a separate commercial agreement",
        "the Community License, Version 2.0",
        "the Public License, version 3",
        "a custom license",
        "state law",
    ),
}

# SPDX identifiers by family.
_SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
    UNKNOWN: ("NOASSERTION", "LicenseRef-1.0"),
}

# Key sentences from the standard notices, plus hard negatives (labelled unknown) that use the same vocabulary.
_LICENCE_EXCERPTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{variant} Public License as published by the Free Software Foundation",
        )
        for family, variant in (
            ("GPL", "General"),
            ("LGPL", "Lesser General"),
            ("AGPL", "Affero General"),
        )
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "Copyright the authors. All rights reserved.",
        "All rights reserved worldwide.",
        "All rights reserved. No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
    UNKNOWN: (
        "The seats were reserved for members of the public.",
        "All people have equal rights under the law.",
        "A driving license is required for this work.",
        "The new version of the software was released last week.",
        "They studied at MIT and later joined a software foundation.",
        "Entry is free of charge for any person under twelve.",
        "The general public may obtain a copy of the file.",
        "Permission to build was granted under certain conditions.",
        "The Apache server reads its documentation from a source file.",
        "The domain was reserved for creative projects.",
        "Copyright law protects the rights of authors.",
        "Some rights are reserved to the states.",
    ),
}


def build_labelled_paragraphs() -> list[tuple[str, str]]:
    """Build the training examples as (family, paragraph) pairs."""
    names = [
        (family, name) for family, aliases in _LICENCE_NAMES.items() for name in aliases
    ]
    return [
        *(
            (family, grant.format(name))
            for family, name in names
            for grant in _GRANT_TEMPLATES
        ),
        *(
            (UNKNOWN, mention.format(name))
            for _, name in names
            for mention in _MENTION_TEMPLATES
        ),
        *(
            (family, f"{field}: {identifier}")
            for family, identifiers in _SPDX_IDENTIFIERS.items()
            for identifier in identifiers
            for field in ("SPDX-License-Identifier", "License")
        ),
        *(
            (family, sentence)
            for family, sentences in _LICENCE_EXCERPTS.items()
            for sentence in sentences
        ),
    ]
