"""The standard texts and notices of common licences, by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    terms: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
# Ordered from least to most restrictive.
LICENSE_TERMS = (PERMISSIVE, COPYLEFT, RESTRICTED)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
MIT = f"""{_MIT_GRANT}

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_3_CLAUSE = f"""{BSD_2_CLAUSE}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

UNLICENSE = "This is free and unencumbered software released into the public domain."

# Common formats for one-line licence notices.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
)
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)


def build_license_templates(
    spdx_id: str, terms: str, name: str, *texts: str
) -> list[LicenseTemplate]:
    """Build templates for a licence's standard texts, SPDX tag and one-line notices."""
    notices = [notice.format(name) for notice in _NOTICE_FORMATS]
    variants = (*texts, f"SPDX-License-Identifier: {spdx_id}", *notices)
    return [LicenseTemplate(spdx_id, terms, text) for text in variants]


def build_standard_templates() -> list[LicenseTemplate]:
    templates = [
        *build_license_templates("MIT", PERMISSIVE, "the MIT License", MIT, _MIT_GRANT),
        *build_license_templates("ISC", PERMISSIVE, "the ISC License", ISC),
        *build_license_templates(
            "Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0", APACHE_HEADER
        ),
        *build_license_templates(
            "MPL-2.0", COPYLEFT, "the Mozilla Public License 2.0", MOZILLA_HEADER
        ),
        *build_license_templates("Unlicense", PERMISSIVE, "the Unlicense", UNLICENSE),
        *build_license_templates("CC0-1.0", PERMISSIVE, "CC0 1.0"),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved"
        ),
    ]
    for num_clauses, text in ((2, BSD_2_CLAUSE), (3, BSD_3_CLAUSE)):
        name = f"the BSD {num_clauses}-Clause License"
        full_text = f"{text}\n\n{_BSD_DISCLAIMER}"
        templates += build_license_templates(
            f"BSD-{num_clauses}-Clause", PERMISSIVE, name, full_text
        )
    for spdx_id, name, version in _GNU_LICENSES:
        header = _GNU_HEADER.format(name=name, version=version)
        templates += build_license_templates(
            spdx_id, COPYLEFT, f"the {name}, version {version}", header
        )
    for code, name, terms in _CREATIVE_COMMONS_LICENSES:
        notice = f"This work is licensed under a Creative Commons {name} 4.0 International License"
        templates += build_license_templates(
            f"CC-{code}-4.0", terms, f"CC {code} 4.0", notice
        )
    return templates
