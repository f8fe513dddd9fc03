"""License text templates used for license detection, labeled by SPDX identifier."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license_id: str
    text: str


# Adding or removing one of these words changes or invalidates the license. The same applies to numbers.
DECISIVE_WORDS = frozenset(
    "affero lesser library later only never no not nc nd sa noderivatives noncommercial sharealike".split()
)
# Words that negate a license grant when they precede it in the same clause.
NEGATIONS = frozenset("cannot neither never no none nor not nothing".split())
# Labels that introduce the SPDX license expression of a file or package.
SPDX_LABEL = "SPDX-License-Identifier:"
FIELD_LABEL = "License:"

# Standard notices and grants, as published by the license stewards.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the"
    " Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met: Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)
_NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License."
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# License names as they appear in statements such as "Released under the MIT License".
_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
}
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_LATER_VERSIONS = [
    "or later",
    "or any later version",
    "or (at your option) any later version",
]
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates for the notices, names and labeled SPDX ids of common licenses."""
    templates = [
        *map(LicenseTemplate._make, _NOTICES.items()),
        *_gnu_templates(),
        *_creative_commons_templates(),
    ]
    templates += [
        LicenseTemplate(license_id, f"under {name}")
        for license_id, names in _NAMES.items()
        for name in names
    ]
    spdx_ids = dict.fromkeys(template.license_id for template in templates)
    return templates + [
        LicenseTemplate(name, f"{label} {name}")
        for label in (SPDX_LABEL, FIELD_LABEL)
        for name in spdx_ids
    ]


def _gnu_templates() -> Iterator[LicenseTemplate]:
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            yield LicenseTemplate(
                f"{family}-{version}-or-later",
                _GNU_NOTICE.format(name=name, version=version),
            )
            for alias in (name, f"GNU {family}", family):
                yield LicenseTemplate(
                    f"{family}-{version}", f"under {alias}, version {version}"
                )
                for suffix in _LATER_VERSIONS:
                    yield LicenseTemplate(
                        f"{family}-{version}-or-later",
                        f"under {alias}, version {version} {suffix}",
                    )


def _creative_commons_templates() -> Iterator[LicenseTemplate]:
    for variant in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[code] for code in variant.split("-"))
        for version in _CC_VERSIONS:
            yield LicenseTemplate(
                f"CC-{variant}-{version}", f"under CC {variant} {version}"
            )
            yield LicenseTemplate(
                f"CC-{variant}-{version}", f"Creative Commons {terms} {version}"
            )
            yield LicenseTemplate(
                f"CC-{variant}-{version}",
                f"creativecommons.org/licenses/{variant}/{version}",
            )
