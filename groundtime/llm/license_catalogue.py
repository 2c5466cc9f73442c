"""Training data for the licence classifier: standard notices, negative examples and a folder of full licence texts."""

import logging
import os
from collections import defaultdict
from pathlib import Path

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Where Debian and its derivatives install the full texts of the common licences.
SYSTEM_LICENSE_DIR = "/usr/share/common-licenses"

# Common licence names by family.
_LICENSE_NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "Apache": ["the Apache License, Version 2.0", "the Apache License", "Apache-2.0"],
    "BSD": [
        "the BSD License",
        "the BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD",
    ],
    "ISC": ["the ISC License", "ISC"],
    "GPL": [
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "the GNU GPL",
        "GPL",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU LGPL, version 3",
        "LGPL",
        "LGPLv2",
        "LGPLv3",
    ],
    "AGPL": [
        "the GNU Affero General Public License",
        "the GNU AGPL, version 3",
        "AGPL",
        "AGPLv3",
    ],
    "GFDL": ["the GNU Free Documentation License", "GFDL"],
    "MPL": ["the Mozilla Public License, v. 2.0", "the Mozilla Public License", "MPL"],
    "Artistic": ["the Artistic License", "Artistic-2.0"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA",
        "the Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND",
        "a Creative Commons Attribution-NoDerivatives License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA",
        "a Creative Commons Attribution-NonCommercial License",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0", "the Unlicense"],
}
# Sentence templates that grant, deny or only mention a named licence.
_GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Available under {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
]
_DENIAL_TEMPLATES = [
    "This work is not licensed under {}.",
    "Not released under {}.",
    "This work is no longer available under {}.",
    "It was never distributed under the terms of {}.",
    "Formerly licensed under {}.",
]
_MENTION_TEMPLATES = [
    "What is {}?",
    "It is compatible with {}.",
    "An article about {} and its history.",
]
# These phrases appear in copyright lines under any licence, so they determine the result only if none is granted.
RIGHTS_RESERVED_NOTICES = [
    "All rights reserved.",
    "Copyright, all rights reserved.",
    "All rights are reserved.",
]
# Standard sentences from short licences and from the notices that longer licences require.
_LICENSE_EXCERPTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "Apache": [
        "you may not use this file except in compliance with the License",
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "GPL": [
        "redistribute it and/or modify it under the terms of the GNU General Public License"
    ],
    "LGPL": [
        "redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    ],
    "AGPL": [
        "redistribute it and/or modify it under the terms of the GNU Affero General Public License"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain."
    ],
    PROPRIETARY: [
        *RIGHTS_RESERVED_NOTICES,
        "No part of this work may be reproduced without written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ],
}
# File header shared by the GNU software licences; only the licence name differs.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of {} as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)
_GNU_NAMES = {
    "GPL": _LICENSE_NAMES["GPL"][1],
    "LGPL": _LICENSE_NAMES["LGPL"][0],
    "AGPL": _LICENSE_NAMES["AGPL"][0],
}
# Negative examples: licences outside the listed families, and unrelated sentences with similar vocabulary.
_OTHER_NAMES = [
    "the Eclipse Public License, Version 2.0",
    "the Boost Software License",
    "a commercial license",
]
_HARD_NEGATIVES = [
    "They studied at MIT and work in the general area of public health.",
    "The Apache server was updated to version 2.0 under heavy load.",
    "A driving license is available to any person over 18.",
    "The prisoner was released under the terms of the agreement.",
    "All seats are reserved, and human rights are universal.",
    "The gnu is a large antelope, and the general public may visit it free of charge.",
    "Send a copy by CC to the House of Commons.",
    "Version 3 of this software runs on BSD and in Mozilla browsers.",
    "This work is creative, but the attribution of the source is not certain.",
    "Copying a file to a public domain name is permitted with written permission.",
    "To install the program, copy the source code of the library to your computer, modify the files that you need, "
    "and run the executable. The documentation of each new version describes the changes made to the package.",
    "The tenant shall give written notice to the other party before the end of this agreement, and is liable for "
    "damages to the property, including the cost of repair, to the extent that the conditions of applicable law allow.",
]


def _build_catalogue() -> dict[str, list[str]]:
    notices = {
        family: [
            template.format(name) for template in _GRANT_TEMPLATES for name in names
        ]
        for family, names in _LICENSE_NAMES.items()
    }
    for family, sentences in _LICENSE_EXCERPTS.items():
        notices[family] = [*notices.get(family, []), *sentences]
    for family, name in _GNU_NAMES.items():
        notices[family].append(_GNU_HEADER.format(name))
    non_grants = [
        template.format(names[0])
        for template in [*_DENIAL_TEMPLATES, *_MENTION_TEMPLATES]
        for names in _LICENSE_NAMES.values()
    ]
    other_grants = [
        template.format(name) for template in _GRANT_TEMPLATES for name in _OTHER_NAMES
    ]
    return notices | {UNKNOWN: [*non_grants, *other_grants, *_HARD_NEGATIVES]}


CATALOGUE = _build_catalogue()


def read_full_texts(folder: str | None = None) -> dict[str, list[str]]:
    """Read the distinct licence texts in a local folder, grouped by family and ordered by file name.

    Files are named ``family[-version]``. The folder defaults to ``LICENSE_TEXT_DIR``, then to the system folder. If the
    system folder is missing, log a warning and return no texts. An explicitly configured folder must exist.
    """
    folder = folder or os.environ.get("LICENSE_TEXT_DIR")
    if not folder and not Path(SYSTEM_LICENSE_DIR).is_dir():
        logging.getLogger(__name__).warning(
            "Only licence notices are learned. Set LICENSE_TEXT_DIR for full texts."
        )
        return {}
    prefix_to_family = {family: family for family in CATALOGUE} | {
        "CC0": "public-domain",
        "Unlicense": "public-domain",
    }
    texts_by_family = defaultdict(list)
    for path in sorted(Path(folder or SYSTEM_LICENSE_DIR).iterdir()):
        if path.is_file() and not path.is_symlink():
            name = path.name.removesuffix(".txt")
            prefix = max(
                (
                    prefix
                    for prefix in prefix_to_family
                    if f"{name}-".startswith(f"{prefix}-")
                ),
                key=len,
                default=None,
            )
            texts_by_family[prefix_to_family.get(prefix, name.split("-")[0])].append(
                path.read_text("utf-8", "replace")
            )
    return {
        family: list(dict.fromkeys(texts)) for family, texts in texts_by_family.items()
    }
