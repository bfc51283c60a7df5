"""Licence templates: usual wordings of notices, the notices of the GNU licences, and the full texts in ``license_texts``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

#: Names in use, by SPDX identifier.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 license", "Apache License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license", "New BSD License", "BSD license"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC0-1.0": ["Creative Commons Zero v1.0 Universal license", "CC0 1.0 Universal", "CC0 license"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL", "GPL license"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU LGPL"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "LGPLv3"],
    "MIT": ["MIT License", "MIT licence"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
}
#: No wording has so many words around the name that another licence's name in it would still come near.
WORDINGS = [f"{before}{verb} under {link}{{}}" for verb in ("licensed", "released", "distributed", "available") for before in ("", "is ")
            for link in ("", "the ", "a ")] + [f"{verb} under the terms of the {{}}" for verb in ("licensed", "released", "distributed", "available")]

_FREE = ("This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
         "Foundation, either version {version} of the License, or (at your option) any later version.")
_GNU = [("AGPL-3.0", "GNU Affero General Public License", "3"), ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3")]
#: Shorter paragraphs and sentences of a full text are headings and the like, which name no licence.
MIN_WORDS = 12


def wordings() -> Iterator[tuple[str, str]]:
    for license_id, names in NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in names:
            yield from ((license_id, wording.format(name)) for wording in WORDINGS)
    for license_id, name, version in _GNU:
        yield license_id, _FREE.format(name=name, version=version)
        yield license_id, f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
        yield license_id, f"You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."


def full_texts() -> Iterator[tuple[str, str]]:
    """Paragraphs and sentences of the full licence texts."""
    for file in sorted(files("siteforge.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        for paragraph in re.split(r"\n\s*\n", file.read_text(encoding="utf-8")):
            for part in {paragraph, *re.split(r"(?<=[.!?])\s+", paragraph)}:
                if len(part.split()) >= MIN_WORDS:
                    yield file.name.removesuffix(".txt"), part
