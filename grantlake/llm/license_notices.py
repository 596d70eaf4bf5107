"""Reference phrases used to detect common licenses."""

_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard one-line notices and distinctive license excerpts, keyed by SPDX identifier.
NOTICES = {
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Distributed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["This work is marked with CC0 1.0 Universal."],
    **{
        spdx_id: [
            f"This work is licensed under the GNU {variant} Public License, version {version}.",
            f"under the terms of the GNU {variant} Public License as published by the Free Software"
            f" Foundation, either version {version} of the License",
        ]
        for spdx_id, (variant, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": [
            f"Licensed under CC {code} 4.0.",
            f"licensed under a Creative Commons {terms} 4.0 International License",
        ]
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    },
}
