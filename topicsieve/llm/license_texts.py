"""Standard templates for the license scan: public license texts, headers and short notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text used to detect a license. Its ``kind`` is text, header, notice or tag.

    ``names`` are the phrases in ``wording`` that distinguish this license from others. A match must
    contain the first occurrence of each phrase verbatim.
    """

    license_id: str
    kind: str
    wording: str
    names: tuple[str, ...] = ()


# Conventional names and versions of common licenses, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License", "version 3"),
    "Apache-2.0": ("Apache License", "version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("GNU General Public License", "version 2"),
    "GPL-3.0": ("GNU General Public License", "version 3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "version 3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License", "version 2.0"),
}

# Published texts and file headers of selected licenses.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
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
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {0}
as published by the Free Software Foundation, either {1} of the License, or (at your option) any
later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for
more details.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def _format_notice(verb: str, names: tuple[str, ...]) -> str:
    article = "the " if names[0].endswith("License") else ""
    return f"{verb} under {article}{', '.join(names)}"


STANDARD_TEMPLATES = (
    Template("Apache-2.0", "header", APACHE_HEADER, LICENSE_NAMES["Apache-2.0"]),
    Template("BSD-2-Clause", "text", BSD_TEXT.format(third_clause="")),
    Template(
        "BSD-3-Clause",
        "text",
        BSD_TEXT.format(third_clause=BSD_THIRD_CLAUSE),
        ("endorse or promote",),
    ),
    *(
        Template(spdx_id, "header", GNU_HEADER.format(*names), names)
        for spdx_id, names in LICENSE_NAMES.items()
        if "GPL" in spdx_id
    ),
    Template("MIT", "text", MIT_TEXT),
    Template("MPL-2.0", "header", MPL_HEADER, ("Mozilla Public License", "2.0")),
    Template("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved"),
    *(
        Template(spdx_id, "tag", f"SPDX-License-Identifier: {spdx_id}", (spdx_id,))
        for spdx_id in LICENSE_NAMES
    ),
    *(
        Template(spdx_id, "notice", _format_notice(verb, names), names)
        for spdx_id, names in LICENSE_NAMES.items()
        for verb in ("distributed", "licensed", "released")
    ),
)
