"""Labelled training paragraphs for the licence classifier: common licence names, notices and hard negatives."""

from __future__ import annotations

import random
import textwrap

UNKNOWN = "unknown"
NONE = "none"

# Common licence names by family. UNKNOWN holds examples of licences outside the listed families.
LICENCE_NAMES = {
    "apache": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 license",
        "Apache Software License",
    ],
    "bsd": [
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "New BSD License",
        "BSD-style license",
    ],
    "mit": ["MIT License", "MIT Licence (MIT)", "Expat License", "MIT-style license"],
    "gpl": [
        "GNU General Public License, version 3",
        "GNU General Public License v2.0",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": [
        "GNU Lesser General Public License, version 2.1",
        "GNU Lesser General Public License v3",
        "GNU LGPL",
    ],
    "agpl": [
        "GNU Affero General Public License, version 3",
        "Affero General Public License",
        "GNU AGPL",
        "AGPLv3",
    ],
    "mpl": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 1.1",
        "MPL 2.0",
    ],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives 4.0 License",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0 Public Domain Dedication", "Unlicense"],
    UNKNOWN: [
        "Eclipse Public License 2.0",
        "Artistic License",
        "Boost Software License, Version 1.0",
        "Open Font License",
        "European Union Public Licence",
        "Open Government Licence v3.0",
        "license in the accompanying file",
    ],
}
SPDX_IDS = {
    "apache": ["Apache-2.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "mit": ["MIT"],
    "gpl": ["GPL-2.0-only", "GPL-3.0-or-later"],
    "lgpl": ["LGPL-2.1-only", "LGPL-3.0-or-later"],
    "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "mpl": ["MPL-2.0"],
    "public-domain": ["CC0-1.0"],
    UNKNOWN: ["EPL-2.0", "Zlib"],
}
# Characteristic sentences from the licences' published texts and recommended notices.
NOTICES = {
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    **{
        family: [
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} "
            "as published by the Free Software Foundation",
            f"You should have received a copy of the {name} along with this program.",
        ]
        for family, name in (
            ("gpl", "GNU General Public License"),
            ("lgpl", "GNU Lesser General Public License"),
            ("agpl", "GNU Affero General Public License"),
        )
    },
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "This work has been dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ],
}
_SENTENCE_TEMPLATES = [
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
]
# Sentences that share vocabulary with licence notices but do not grant a licence.
_HARD_NEGATIVES = [
    "She studied at MIT and later taught there.",
    "Er kam mit dem Zug und blieb mit uns.",
    "The Apache lived in the south-west long before the railway came.",
    "The site runs on an Apache server, version 2.4.",
    "He lost his driving license in 2019.",
    "The pub is licensed to sell wine and beer.",
    "The museum is open to the general public on Sundays.",
    "A gnu is a large antelope.",
    "All seats are reserved for members.",
    "The march called for equal rights for all.",
    "The prisoner was released under guard.",
    "The House of Commons debated funding for the creative arts.",
    "Version 3 of the software was released in March.",
    "This work is based on a study published by the foundation.",
    "Please cc me by Friday.",
    "Each public domain name points to a server.",
    "Mozilla has published a new browser.",
    "Under the terms of the treaty, trade is free of charge.",
]
_N_VARIANTS = 3


def build_templates() -> list[tuple[str, str]]:
    """Return a (family, text) pair for every name, SPDX tag and notice that can confirm a licence family."""
    spdx = {
        family: [f"SPDX-License-Identifier: {name}" for name in names]
        for family, names in SPDX_IDS.items()
    }
    return [
        (family, text)
        for table in (LICENCE_NAMES, spdx, NOTICES)
        for family, texts in table.items()
        for text in texts
    ]


def generate_labelled_paragraphs(seed: int = 0) -> list[tuple[str, str]]:
    """Generate positive and negative (family, paragraph) examples, with and without surrounding text."""
    rng = random.Random(seed)
    named = [
        (family, template.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for template in _SENTENCE_TEMPLATES
    ]
    notices = [
        (family, text)
        for family, text in build_templates()
        if text not in LICENCE_NAMES.get(family, ())
    ]
    words = [word for _, text in named + notices for word in text.split()]
    random_texts = [
        " ".join(rng.choices(sorted(set(words)), k=rng.randint(1, 25)))
        for _ in range(300)
    ]
    negatives = [
        (NONE, text) for text in _HARD_NEGATIVES * 2 * _N_VARIANTS + random_texts
    ]
    unnamed = [
        (UNKNOWN, template.format("Licence")) for template in _SENTENCE_TEMPLATES[3:]
    ]

    def add_context(text: str) -> str:
        prefix, suffix = (
            rng.choice(["", "Copyright (c) 2020 the authors.", *_HARD_NEGATIVES])
            for _ in range(2)
        )
        return f"{prefix} {text} {suffix}"

    # Long notices are often line-wrapped, so a paragraph may contain only a fragment of one.
    fragments = [
        (family, line)
        for family, text in notices
        for line in _find_distinctive_lines(family, text, notices)
    ]
    base_examples = named + unnamed + fragments + notices * _N_VARIANTS + negatives
    return base_examples + [
        (family, add_context(text))
        for family, text in base_examples + notices * _N_VARIANTS
    ]


def _find_distinctive_lines(
    family: str, text: str, notices: list[tuple[str, str]]
) -> list[str]:
    lines = [
        line
        for width in (60, 70, 80, 100)
        for line in textwrap.wrap(text, width)
        if len(line) >= 50
    ]
    return [
        line
        for line in lines
        if not any(line in notice for label, notice in notices if label != family)
    ]
