"""Default licence text and notice templates, labelled with their SPDX identifiers."""

from pathlib import Path

# Licence family -> (names commonly used in notices, versions).
_FAMILIES = {
    "MIT": (["MIT License"], []),
    "ISC": (["ISC License"], []),
    "Zlib": (["zlib License"], []),
    "Unlicense": (["Unlicense"], []),
    "BSD": (["BSD License"], []),
    "BSD-2-Clause": (["BSD 2-Clause", "Simplified BSD License"], []),
    "BSD-3-Clause": (["BSD 3-Clause", "New BSD License"], []),
    "Apache": (["Apache License", "Apache"], ["1.1", "2.0"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU LGPL", "LGPL"], ["2.1", "3.0"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    "GFDL": (["GNU Free Documentation License", "GFDL"], ["1.2", "1.3"]),
    "CC": (["Creative Commons", "CC"], []),
    "CC0": (["Creative Commons Zero", "CC0"], ["1.0"]),
}
# Creative Commons licence variants, and the terms their codes abbreviate.
_CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
_CC_VERSIONS = ["2.0", "3.0", "4.0"]

# Full text of the short licences, and standard headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""


def default_templates() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs. Unversioned notices use the family as their identifier."""
    families = dict(_FAMILIES)
    for code in _CC_VARIANTS:
        terms = " ".join(_CC_TERMS[part] for part in code.split("-"))
        families[f"CC-{code}"] = (
            [f"Creative Commons {terms}", f"CC {code}"],
            _CC_VERSIONS,
        )
    templates = [
        ("MIT", _MIT),
        ("ISC", _ISC),
        ("BSD-2-Clause", _BSD.format(third_clause="")),
        ("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
        ("Apache-2.0", _APACHE),
        ("MPL-2.0", _MOZILLA),
        ("LicenseRef-Proprietary", "All rights reserved."),
        ("LicenseRef-Public-Domain", "Released into the public domain."),
    ]
    for family, (names, versions) in families.items():
        for version in ["", *versions]:
            identifier = f"{family}-{version}".rstrip("-")
            templates.append((identifier, f"SPDX-License-Identifier: {identifier}"))
            templates += [
                (identifier, f"Licensed under the {name} {version}") for name in names
            ]
            if version and family.endswith("GPL"):
                templates.append(
                    (identifier, _GNU.format(name=names[0], version=version))
                )
    return templates


def read_templates(directory: str) -> list[tuple[str, str]]:
    """Read licence templates from the ``IDENTIFIER.txt`` files in a local directory."""
    paths = sorted(Path(directory).glob("*.txt"))
    return [(path.stem, path.read_text(encoding="utf-8")) for path in paths]
