"""Common licence families, and the templates and labelled paragraphs generated from them."""

from __future__ import annotations

import re

UNKNOWN = "unknown"

# Names commonly used for each family in licence grants.
LICENSE_NAMES = {
    "MIT": ["the MIT License", "the MIT licence", "the Expat License"],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache Software License",
        "Apache-2.0",
    ],
    "BSD": ["the BSD License", "a BSD-style license", "BSD-3-Clause", "BSD-2-Clause"],
    "MPL": [
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ],
    "GPL": [
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "public-domain": ["CC0 1.0", "the Unlicense", "the CC0 Public Domain Dedication"],
    "proprietary": ["a proprietary license", "a commercial license agreement"],
}

# Sentences from each family's standard notice.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    ],
    "Apache": [
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "See the License for the specific language governing permissions and limitations under "
        "the License",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "MPL": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/",
    ],
    **{
        family: [
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of {LICENSE_NAMES[family][0]} as published by the Free Software Foundation"
        ]
        for family in ("GPL", "LGPL", "AGPL")
    },
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
}

GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This file is distributed under the terms of {}, version 3 or later.",
    "The text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {}.",
    "This Source Code Form is subject to the terms of {}.",
    "Copyright 2020 the authors. Published under {}, version 2.",
    "License: {}",
    "SPDX-License-Identifier: {}",
]
CONTEXT_TEMPLATES = [
    "{}.",
    "Copyright (c) 2019 Example Ltd. {}.",
    "{}. See the website for details.",
    "Notice: {}.",
    "© 2023 the authors. {}.",
    "{}. Contact us with any questions.",
    "Home | Imprint | {}",
    "Last updated in March. {}.",
]
MENTION_TEMPLATES = [
    "The article compares {} with older ones.",
    "Lawyers still argue about what {} means.",
    "Who wrote {}, and why?",
]
OTHER_LICENSES = [
    "the Eclipse Public License 2.0",
    "the Artistic License",
    "the Open Font License 1.1",
    "the Boost Software License",
    "the Open Government Licence",
    "our own terms",
]
UNRELATED_SENTENCES = [
    "She renewed her driving license last week",
    "He studied physics at MIT",
    "The Apache server was restarted",
    "A gnu is a large antelope",
    "The park is open to the general public",
    "All seats are reserved",
    "Human rights apply to all people",
    "Version 2.0 was released under great pressure",
    "Please cc the whole team on version 4.0",
    "The domain name is public",
    "Creative work needs free time",
    "This software copies a file",
    "Permission to build was granted",
    "Mozilla ships a browser for BSD",
    "Tous les jours, alle Tage, todos los días",
    "Nothing happened",
]


def templates() -> list[tuple[str, str]]:
    """Return ``(family, text)`` for every licence name and notice."""
    entries = (*LICENSE_NAMES.items(), *NOTICES.items())
    return [(family, text) for family, texts in entries for text in texts]


def build_labelled_paragraphs() -> list[tuple[str, str]]:
    """Generate ``(family, text)`` training examples.

    Passing mentions, other licences, single words and unrelated text are labelled ``unknown``.
    """
    all_names = [name for names in LICENSE_NAMES.values() for name in names]
    corpus = " ".join([*GRANT_TEMPLATES, *(text for _, text in templates())]).lower()
    combinations = (
        (GRANT_TEMPLATES, {**LICENSE_NAMES, UNKNOWN: OTHER_LICENSES}),
        (CONTEXT_TEMPLATES, {**NOTICES, UNKNOWN: UNRELATED_SENTENCES}),
        (MENTION_TEMPLATES, {UNKNOWN: all_names}),
        (["{}", "It is {}."], {UNKNOWN: sorted(set(re.findall(r"\w+", corpus)))}),
    )
    return [
        (family, template.format(text))
        for sentence_templates, texts_by_family in combinations
        for family, texts in texts_by_family.items()
        for text in texts
        for template in sentence_templates
    ]
