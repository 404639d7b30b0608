"""Templates for detecting public licenses, each with its SPDX identifier."""

import re
from importlib import resources
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template for one form of a license: its full ``text``, its standard ``notice`` or a ``statement``.

    Words between « and » are placeholders that may be replaced or omitted.
    """

    license: str
    form: str
    wording: str


# Creative Commons license elements, their valid combinations, and the versions in use.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# GNU license identifiers, mapped to the words before "Public License" in their titles.
_GNU_KINDS = {
    "AGPL-3.0": "Affero General",
    "GPL-2.0": "General",
    "GPL-3.0": "General",
    "LGPL-2.0": "Library General",
    "LGPL-2.1": "Lesser General",
    "LGPL-3.0": "Lesser General",
}


def _cc_names(kind: str, version: str) -> tuple[str, ...]:
    return (
        f"CC {kind} {version}",
        f"Creative Commons {'-'.join(map(_CC_ELEMENTS.get, kind.split('-')))} {version}",
    )


def _gnu_names(license_id: str) -> tuple[str, ...]:
    acronym, version = license_id.split("-")
    title = f"GNU {_GNU_KINDS[license_id]} Public License, version {version}"
    return title, license_id, f"GNU {license_id}", f"{acronym}v{version}"


# Names used in license statements, keyed by SPDX identifier.
LICENSE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MIT-0": ("MIT No Attribution License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "Unlicense": ("Unlicense",),
    **{
        f"CC-{kind}-{version}": _cc_names(kind, version)
        for kind in _CC_KINDS
        for version in _CC_VERSIONS
    },
    **{license_id: _gnu_names(license_id) for license_id in _GNU_KINDS},
}

# The SPDX identifiers of common exceptions, which follow WITH in an expression.
LICENSE_EXCEPTIONS = (
    "Classpath-exception-2.0",
    "GCC-exception-3.1",
    "Linux-syscall-note",
    "LLVM-exception",
)

# The texts and notices below are copied from the published licenses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE «AUTHORS OR COPYRIGHT
HOLDERS» BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE «AUTHOR» DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE «AUTHOR» BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE «COPYRIGHT HOLDERS AND CONTRIBUTORS» "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE «COPYRIGHT HOLDER OR CONTRIBUTORS» BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """Neither the name of the «copyright holder» nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at «http»://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_NOTICE = """«This program» is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def _format_statement(name: str) -> str:
    return f"under {name}" if name.startswith("CC") else f"under the {name}"


def _load_full_text_templates() -> list[LicenseTemplate]:
    """Load the long license texts, one per file. Appendices only give usage advice, so they are marked optional."""
    license_files = sorted(
        resources.files("tapemill.llm").joinpath("full_licenses").iterdir(),
        key=lambda file: file.name,
    )
    appendix_pattern = re.compile(
        r"END OF TERMS AND CONDITIONS.*|ADDENDUM: How to use.*", re.DOTALL
    )
    return [
        LicenseTemplate(
            file.name.removesuffix(".txt"),
            "text",
            appendix_pattern.sub(r"«\g<0>»", file.read_text(encoding="utf-8")),
        )
        for file in license_files
    ]


TEMPLATES = (
    *_load_full_text_templates(),
    LicenseTemplate("MIT", "text", _MIT),
    LicenseTemplate("ISC", "text", _ISC),
    LicenseTemplate("BSD-2-Clause", "text", _BSD.format(third_clause="")),
    LicenseTemplate(
        "BSD-3-Clause", "text", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)
    ),
    LicenseTemplate("Apache-2.0", "notice", _APACHE_NOTICE),
    LicenseTemplate(
        "Apache-2.0", "notice", _APACHE_NOTICE.partition(" You may obtain")[0]
    ),
    *(
        LicenseTemplate(
            license_id,
            "notice",
            _GNU_NOTICE.format(kind=kind, version=license_id.partition("-")[2]),
        )
        for license_id, kind in _GNU_KINDS.items()
    ),
    LicenseTemplate("MPL-2.0", "notice", _MOZILLA_NOTICE),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "statement", "All rights reserved"
    ),
    *(
        LicenseTemplate(license_id, "statement", _format_statement(name))
        for license_id, names in LICENSE_NAMES.items()
        for name in names
    ),
)
