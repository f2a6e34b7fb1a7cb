"""Licence names and standard excerpts, and the labelled training notices generated from them."""

import random
from collections.abc import Iterator

NO_LICENCE, UNKNOWN = "none", "unknown"

# Common names and SPDX identifiers for each licence family.
LICENCE_NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "apache": (
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache License",
        "Apache-2.0",
    ),
    "bsd": (
        "BSD License",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "Simplified BSD License",
        "BSD-style license",
        "BSD",
    ),
    "cc-by": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
        "CC-BY",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC-BY-NC-ND",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives License",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "CC-BY-ND",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "CC-BY-SA",
    ),
    "gpl": (
        "GNU General Public License, version 3",
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPLv3",
    ),
    "lgpl": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPLv3"),
    "mit": ("MIT License", "MIT Licence", "MIT-style license", "Expat License", "MIT"),
    "mpl": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0", "Creative Commons Zero", "Unlicense"),
}
# Licences outside those families, used to generate training examples for the unknown class.
OTHER_LICENCE_NAMES = (
    *(
        "Academic Free License 3.0",
        "Artistic License 2.0",
        "Boost Software License",
        "CDDL-1.0",
        "CeCILL licence",
    ),
    *(
        "Eclipse Public License, version 2.0",
        "European Union Public Licence",
        "GNU Free Documentation License",
    ),
    *(
        "ISC",
        "LaTeX Project Public License",
        "Microsoft Public License",
        "NCSA",
        "ODbL",
        "PostgreSQL License",
    ),
    *("SIL Open Font License", "Sleepycat License", "Vim License", "zlib License"),
)
# Common notice formats, with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This project is available under a {}; see the LICENSE file for details.",
    "Use of this source code is governed by the {}.",
    "Copyright (c) the authors. All rights reserved. Published under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
# Excerpts from each licence's standard notice.
LICENCE_EXCERPTS = {
    "agpl": (
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "apache": (
        "You may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ),
    "gpl": (
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "lgpl": (
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
}
# Synthetic sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "She renewed her driving licence before it expired.",
    "The pub is licensed to sell wine, and is open to the general public.",
    "Only a licensed electrician may work under the floor.",
    "The Apache helicopter was released from service.",
    "Apache 2.0 serves this file from its source folder.",
    "Researchers at MIT published the details of the project.",
    "MIT",
    "The gnu is a creative grazer, and the lesser kudu a shy one.",
    "All seats are reserved, and human rights are the subject of the talk.",
    "The prisoner was released under the terms of the treaty.",
    "Version 3 of the software is available; use any free copy of the code.",
    "Mozilla runs on BSD in binary form without modification.",
    "The House of Commons granted permission for the publication of the law.",
    "The authors' work is distributed in the public library.",
    "Send a copy by cc to each person on the list.",
)

_VARIANTS = 12
_WORD_DROPOUT_RATE = 0.1


def generate_labelled_notices(seed: int = 42) -> Iterator[tuple[str, str]]:
    """Yield (class, text) examples from templated names, excerpts and hard negatives, augmented by word dropout."""
    rng = random.Random(seed)

    def apply_word_dropout(text: str) -> str:
        words = text.split()
        return " ".join(
            word
            for word in words
            if len(words) < 6 or "{}" in word or rng.random() > _WORD_DROPOUT_RATE
        )

    for family, names in (LICENCE_NAMES | {UNKNOWN: OTHER_LICENCE_NAMES}).items():
        for name in names:
            yield from (
                (family, variant.format(name))
                for template in NOTICE_TEMPLATES
                for variant in (template, apply_word_dropout(template))
            )
    for family, texts in (LICENCE_EXCERPTS | {NO_LICENCE: HARD_NEGATIVES}).items():
        for text in texts:
            yield from (
                (family, apply_word_dropout(text) if variant_index else text)
                for variant_index in range(_VARIANTS)
            )


def templates() -> Iterator[tuple[str, str]]:
    """Return (family, text) pairs for the licence names and excerpts used to confirm predictions."""
    return (
        (family, text)
        for source in (LICENCE_NAMES, LICENCE_EXCERPTS)
        for family, texts in source.items()
        for text in texts
    )
