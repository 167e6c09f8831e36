"""The built-in licence catalogue: full texts of short licences, digests and headers of long ones, and notices."""

from __future__ import annotations

from collections.abc import Iterator

_MIT = """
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

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_GNU_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# SPDX identifier -> (category, aliases used in notices and titles, licence texts).
LICENSES = {
    "0BSD": ("permissive", ["BSD Zero Clause"], [_ISC.format(condition="")]),
    "AGPL-3.0": (
        "copyleft",
        [
            "AGPLv3",
            "GNU Affero General Public License, version 3",
            "GNU Affero General Public License v3.0",
        ],
        [_GNU_GRANT.format(title="GNU Affero General Public License", version=3)],
    ),
    "Apache-2.0": (
        "permissive",
        ["Apache License 2.0", "Apache License, Version 2.0"],
        [_APACHE_HEADER, _APACHE_HEADER.split("\n\n")[0]],
    ),
    "Artistic-1.0-Perl": ("copyleft", [], []),
    "BSD-2-Clause": (
        "permissive",
        ["2-Clause BSD", "Simplified BSD"],
        [_BSD.format(third_clause="")],
    ),
    "BSD-3-Clause": (
        "permissive",
        ["3-Clause BSD", "New BSD"],
        [_BSD.format(third_clause=_BSD_THIRD_CLAUSE)],
    ),
    "CC-BY-4.0": ("permissive", ["Creative Commons Attribution 4.0 International"], []),
    "CC-BY-NC-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial 4.0 International"],
        [],
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"],
        [],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        ["Creative Commons Attribution-NoDerivatives 4.0 International"],
        [],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International"],
        [],
    ),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"], []),
    "GFDL-1.2": ("copyleft", ["GNU Free Documentation License, Version 1.2"], []),
    "GFDL-1.3": ("copyleft", ["GNU Free Documentation License, Version 1.3"], []),
    "GPL-1.0": ("copyleft", ["GPLv1"], []),
    "GPL-2.0": (
        "copyleft",
        [
            "GPLv2",
            "GNU General Public License, version 2",
            "GNU General Public License v2.0",
        ],
        [_GNU_GRANT.format(title="GNU General Public License", version=2)],
    ),
    "GPL-3.0": (
        "copyleft",
        [
            "GPLv3",
            "GNU General Public License, version 3",
            "GNU General Public License v3.0",
        ],
        [_GNU_GRANT.format(title="GNU General Public License", version=3)],
    ),
    "ISC": ("permissive", [], [_ISC.format(condition=_ISC_CONDITION)]),
    "LGPL-2.0": ("copyleft", ["GNU Library General Public License, version 2"], []),
    "LGPL-2.1": (
        "copyleft",
        ["LGPLv2.1", "GNU Lesser General Public License, version 2.1"],
        [],
    ),
    "LGPL-3.0": (
        "copyleft",
        [
            "LGPLv3",
            "GNU Lesser General Public License, version 3",
            "GNU Lesser General Public License v3.0",
        ],
        [_GNU_GRANT.format(title="GNU Lesser General Public License", version=3)],
    ),
    "MIT": ("permissive", ["MIT License (MIT)"], [_MIT]),
    "MPL-1.1": ("copyleft", ["Mozilla Public License, Version 1.1"], []),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
        [_MPL_HEADER],
    ),
    "Unlicense": ("public_domain", [], []),
    "Zlib": ("permissive", [], [_ZLIB]),
}
ALL_RIGHTS_RESERVED = (
    "LicenseRef-All-Rights-Reserved",
    "proprietary",
    "All rights reserved.",
)

# Canonical digests of long licences. These cover the published text and, if it has an appendix, the text before the
# appendix with and without the line "END OF TERMS AND CONDITIONS". Scan a text to get its digest as ``text_digest``.
FULL_TEXT_DIGESTS = {
    "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2": "Apache-2.0",
    "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa": "Apache-2.0",
    "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1": "Apache-2.0",
    "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c": "Artistic-1.0-Perl",
    "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572": "CC0-1.0",
    "94c428c0470c412b5086b5d9d94090845ab956944e74ec3845841b6addc0b49e": "GFDL-1.2",
    "db7da6d545ee8eb702ff43c7f37197f09bdd69ba2d8c51c5b89b169414fa91ff": "GFDL-1.3",
    "53730a6091e507c326d55333d1cd16b9a6896418d7ba348725a9a576e69ca10c": "GPL-1.0",
    "e8a6eefe59df2bec65ece5b67497d84237056edb4ac16825e3b9e1830a1a0a2a": "GPL-1.0",
    "4b8d30c730a9087941566a97cfb26de0c2179ef7c083c7a1b21aeb8829be4d71": "GPL-1.0",
    "3d1f65260ff235aebb3476290cbd5cdccb887ec0ad9a2458b5108404a11a8433": "GPL-2.0",
    "97f338ac2625a1ded00cd090591f873aab53442c9e758e1c1768d8a8080e355c": "GPL-2.0",
    "aff278d933f27394d66e23415d3cf3aa20938a7ac48a4bdd55a27a6021ad37da": "GPL-2.0",
    "4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1": "GPL-3.0",
    "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903": "GPL-3.0",
    "f180150656555c7298c0b4d6353e372231e2ef93255a9ee8c45bc0b42e64d93a": "GPL-3.0",
    "e88d02e6b7c095e4c1c8348bba56e1f3560e64b8952270ffdee1412fe94eb312": "LGPL-2.0",
    "b99ba550eb289d2a56370cf12274dd78319e7210f4ea5111c6d8bbcf8126f382": "LGPL-2.0",
    "f1b1973c1e4c33d811ef97635971b408f74ac43021b0848895cacf576656be81": "LGPL-2.0",
    "204f7f34c7155ba6f6701f5b64d4a45fb15b56e516bd63286d6496e3330653f4": "LGPL-2.1",
    "a0d5952c8bff67050cbee62b351f964a55d84e08795e70feb1d733aabf9f94e4": "LGPL-2.1",
    "7278255499f88a0f5045acee96b4cc916a2967a4d21a9486dd2160227f095405": "LGPL-2.1",
    "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98": "LGPL-3.0",
    "cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141": "MPL-1.1",
    "e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363": "MPL-2.0",
}

_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This file is",
    "This software is",
)
_NOTICE_VERBS = ("licensed under", "released under", "distributed under")
_NAME_TEMPLATES = ("{}", "the {}", "{} License", "the {} License", "a {} License")


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (identifier, category, text) for every notice and every licence text, with and without a title."""
    yield ALL_RIGHTS_RESERVED
    for spdx_id, (category, aliases, texts) in LICENSES.items():
        titles = [
            template.format(name)
            for name in (spdx_id, *aliases)
            for template in _NAME_TEMPLATES
        ]
        variants = [
            *(
                f"SPDX-License-Identifier: {spdx_id}{suffix}"
                for suffix in ("", "-only", "-or-later")
            ),
            *(
                f"{subject} {verb} {title}"
                for subject in _NOTICE_SUBJECTS
                for verb in _NOTICE_VERBS
                for title in titles
            ),
            *(f"{title}\n{text}" for title in ("", *titles) for text in texts),
        ]
        yield from ((spdx_id, category, variant) for variant in variants)
