"""Default licence texts and notices matched by `licenses.scan_licenses`, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. `category` allows filtering by permitted use rather than by specific licence."""

    license: str
    category: str
    text: str


# SPDX identifier, category, and the names that can follow "licensed under".
_NAMED_LICENSES = (
    ("MIT", "permissive", ["MIT License"]),
    ("ISC", "permissive", ["ISC License"]),
    ("Apache-2.0", "permissive", ["Apache License, Version 2.0", "Apache 2.0"]),
    (
        "BSD-2-Clause",
        "permissive",
        ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    ),
    ("BSD-3-Clause", "permissive", ["BSD 3-Clause", "3-Clause BSD", "New BSD License"]),
    ("BSL-1.0", "permissive", ["Boost Software License, Version 1.0"]),
    ("MPL-2.0", "copyleft", ["Mozilla Public License, Version 2.0", "MPL 2.0"]),
    ("EPL-2.0", "copyleft", ["Eclipse Public License, Version 2.0", "EPL 2.0"]),
    (
        "GPL-2.0",
        "copyleft",
        ["GNU General Public License, Version 2", "GNU GPL 2", "GPL 2"],
    ),
    (
        "GPL-3.0",
        "copyleft",
        ["GNU General Public License, Version 3", "GNU GPL 3", "GPL 3"],
    ),
    (
        "LGPL-2.1",
        "copyleft",
        ["GNU Lesser General Public License, Version 2.1", "LGPL 2.1"],
    ),
    (
        "LGPL-3.0",
        "copyleft",
        ["GNU Lesser General Public License, Version 3", "LGPL 3"],
    ),
    (
        "AGPL-3.0",
        "copyleft",
        ["GNU Affero General Public License, Version 3", "AGPL 3"],
    ),
    ("GFDL-1.3", "copyleft", ["GNU Free Documentation License, Version 1.3"]),
    ("CC0-1.0", "public_domain", ["CC0", "Creative Commons Zero"]),
    ("Unlicense", "public_domain", ["Unlicense"]),
)

# Creative Commons licences: code, long name and category. Each is combined with every version listed below.
_CREATIVE_COMMONS_TERMS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# The published texts of the short licences, and the standard file headers of the long ones.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_2_CLAUSE_TEXT = _BSD_TEXT.format(third_clause="")
BSD_3_CLAUSE_TEXT = _BSD_TEXT.format(third_clause="""
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
""")

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version.
"""
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

DEFAULT_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", MIT_TEXT),
    LicenseTemplate("ISC", "permissive", ISC_TEXT),
    LicenseTemplate("BSD-2-Clause", "permissive", BSD_2_CLAUSE_TEXT),
    LicenseTemplate("BSD-3-Clause", "permissive", BSD_3_CLAUSE_TEXT),
    LicenseTemplate("Apache-2.0", "permissive", APACHE_HEADER),
    LicenseTemplate("MPL-2.0", "copyleft", MOZILLA_HEADER),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved."
    ),
    *(
        LicenseTemplate(
            spdx_id, "copyleft", GNU_HEADER.format(name=name, version=version)
        )
        for spdx_id, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(spdx_id, category, f"Licensed under the {name}")
        for spdx_id, category, names in _NAMED_LICENSES
        for name in names
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-{version}", category, f"Licensed under {name} {version}"
        )
        for code, long_name, category in _CREATIVE_COMMONS_TERMS
        for version in _CREATIVE_COMMONS_VERSIONS
        for name in (f"CC {code}", f"Creative Commons {long_name}")
    ),
)
