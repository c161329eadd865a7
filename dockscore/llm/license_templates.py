"""License text templates for license detection, labelled with SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text or notice. A matching passage must contain ``name``, which disambiguates similar licenses."""

    license: str
    text: str
    name: str = ""


# Common one-sentence license notices.
_NOTICES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under the terms of {}",
    "Content is available under {}",
)
# Names of common software licenses as they appear in those notices.
_SOFTWARE_NAMES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
}
# GNU license titles and versions, and the first paragraph of their recommended file header.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} of the "
    "License, or (at your option) any later version."
)
# GNU Free Documentation License versions and the recommended notice.
_GFDL_VERSIONS = ("1.1", "1.2", "1.3")
_GFDL_NOTICE = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the {} or any later "
    "version published by the Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no "
    "Back-Cover Texts."
)
# Headings of long licenses as (name, date). These also detect truncated copies.
_HEADINGS = {
    "AGPL-3.0": ("GNU Affero General Public License Version 3", "19 November 2007"),
    "Apache-2.0": (
        "Apache License Version 2.0",
        "January 2004 http://www.apache.org/licenses/",
    ),
    "BSL-1.0": ("Boost Software License - Version 1.0", "August 17th, 2003"),
    "CC0-1.0": ("CC0 1.0 Universal", ""),
    "EPL-1.0": ("Eclipse Public License - v 1.0", ""),
    "EPL-2.0": ("Eclipse Public License - v 2.0", ""),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3", "3 November 2008"),
    "GPL-1.0": ("GNU General Public License Version 1", "February 1989"),
    "GPL-2.0": ("GNU General Public License Version 2", "June 1991"),
    "GPL-3.0": ("GNU General Public License Version 3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License Version 2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3", "29 June 2007"),
    "MPL-1.1": ("Mozilla Public License Version 1.1", ""),
    "MPL-2.0": ("Mozilla Public License Version 2.0", ""),
}
# Creative Commons license abbreviations, full names and versions.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def build_default_templates() -> list[LicenseTemplate]:
    """Build templates for the most common full license texts, headings, file headers and one-sentence notices."""
    templates = [
        *load_templates(files(__package__) / "license_texts"),
        *load_templates(files(__package__) / "license_texts" / "long"),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved",
            "All rights reserved",
            "All rights reserved",
        ),
        *[
            LicenseTemplate(spdx, f"{name} {date}", name)
            for spdx, (name, date) in _HEADINGS.items()
        ],
    ]
    for version in _GFDL_VERSIONS:
        name = f"GNU Free Documentation License, Version {version}"
        templates.append(
            LicenseTemplate(f"GFDL-{version}", _GFDL_NOTICE.format(name), name)
        )
    for spdx, (title, version) in _GNU_LICENSES.items():
        name = f"{title} as published by the Free Software Foundation, either version {version}"
        templates.append(LicenseTemplate(spdx, _GNU_HEADER.format(name), name))
    for spdx, article, name in _names():
        templates.append(
            LicenseTemplate(
                spdx, f"SPDX-License-Identifier: {spdx}", f"Identifier: {spdx}"
            )
        )
        templates += [
            LicenseTemplate(spdx, notice.format(f"{article} {name}"), name)
            for notice in _NOTICES
        ]
    return list(dict.fromkeys(templates))


def load_templates(folder: Traversable) -> list[LicenseTemplate]:
    """Load a template from each ``<identifier>.txt`` file in ``folder``, e.g. the SPDX license list's text folder."""
    text_files = (file for file in folder.iterdir() if file.name.endswith(".txt"))
    return sorted(
        LicenseTemplate(file.name.removesuffix(".txt"), file.read_text("utf-8"))
        for file in text_files
    )


def _names() -> Iterator[tuple[str, str, str]]:
    for spdx, names in _SOFTWARE_NAMES.items():
        yield from ((spdx, "the", name) for name in names)
    for spdx, (title, version) in _GNU_LICENSES.items():
        yield spdx, "the", f"{title}, version {version}"
    for (abbrev, full_name), (version, edition) in product(
        _CC_TERMS.items(), _CC_VERSIONS.items()
    ):
        yield f"CC-{abbrev}-{version}", "", f"CC {abbrev} {version}"
        yield f"CC-{abbrev}-{version}", "a", f"Creative Commons {full_name} {version} {edition} License"
    yield "CC0-1.0", "", "CC0 1.0"
