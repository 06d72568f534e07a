"""Text templates for the licence scanner, labelled with their SPDX identifiers."""

import re
from collections.abc import Sequence
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text or notice. A match must contain its ``required`` phrase word for word."""

    license: str
    text: str
    required: str = ""


# Names used for each licence in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
}

# Licence families and their versions. The version format varies between notices.
_VERSIONED_LICENSES = {
    "Apache": ("Apache License", ["2.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
}

# Creative Commons licence conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

_DISCLAIMER_START_RE = re.compile(
    r"\s(?:TH(?:E|IS) SOFTWARE IS PROVIDED|Unless required by|This program is distributed)"
)

# The strings below come from the published licence texts and standard file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_UNLICENSE_OPENING = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""


def _build_notice_templates() -> list[LicenseTemplate]:
    names = dict(_LICENSE_NAMES)
    for family, (name, versions) in _VERSIONED_LICENSES.items():
        for version in versions:
            short = version.removesuffix(".0")
            suffixes = (f"version {version}", f"version {short}", f"v{short}", version)
            names[f"{family}-{version}"] = [
                f"the {name} {s}" for s in dict.fromkeys(suffixes)
            ]
    for code in _CC_LICENSES:
        full_name = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        for version in ("3.0", "4.0"):
            aliases = [
                f"CC {code} {version}",
                f"the Creative Commons {full_name} {version}",
            ]
            names[f"CC-{code}-{version}"] = aliases
    return [
        LicenseTemplate(
            license_id, f"{verb} under {name}", required=name.removeprefix("the ")
        )
        for license_id, aliases in names.items()
        for name in aliases
        for verb in ("licensed", "released")
    ]


def _build_gnu_header_templates() -> list[LicenseTemplate]:
    return [
        LicenseTemplate(
            f"{family}-{version}",
            _GNU_HEADER.format(
                name=name, version=(short := version.removesuffix(".0"))
            ),
            required=f"{name} as published by the Free Software Foundation, either version {short}",
        )
        for family, (name, versions) in _VERSIONED_LICENSES.items()
        if family.endswith("GPL")
        for version in versions
    ]


def _build_grant_templates(
    templates: Sequence[LicenseTemplate],
) -> list[LicenseTemplate]:
    """Build variants truncated at the warranty disclaimer, which quoted licences often omit."""
    return [
        template._replace(text=template.text[: disclaimer.start()])
        for template in templates
        if (disclaimer := _DISCLAIMER_START_RE.search(template.text))
    ]


_FULL_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        required="endorse or promote",
    ),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, required="Apache License"),
    LicenseTemplate("MPL-2.0", _MPL_HEADER, required="Mozilla Public License"),
    LicenseTemplate("Unlicense", _UNLICENSE_OPENING),
    *_build_gnu_header_templates(),
)

TEMPLATES = (
    *_FULL_TEXT_TEMPLATES,
    *_build_grant_templates(_FULL_TEXT_TEMPLATES),
    *_build_notice_templates(),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "all rights reserved", "all rights reserved"
    ),
)
