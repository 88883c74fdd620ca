"""Licence texts and the notices by which documents state a licence, by SPDX identifier."""

from importlib.resources import files

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

KNOWN_TEXTS = {
    "MIT": [_MIT, "MIT License\n" + _MIT, "The MIT License (MIT)\n" + _MIT, "MIT License",
            "Released under the MIT License.", "Licensed under the MIT License.",
            "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "ISC": [_ISC, "ISC License\n" + _ISC, "Licensed under the ISC License.", "SPDX-License-Identifier: ISC"],
    "Zlib": [_ZLIB, "zlib License\n" + _ZLIB, "SPDX-License-Identifier: Zlib"],
    "Apache-2.0": [_APACHE_NOTICE, "Apache License, Version 2.0", "Licensed under the Apache License, Version 2.0.",
                   "Released under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "Licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["CC0 1.0 Universal", "Released under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"],
}

_TERMS_END = "END OF TERMS AND CONDITIONS"


def _full_texts(name: str) -> list[str]:
    """The forms in which the full text of a licence is handed on."""
    text = (files("reelflow.llm") / "full_licenses" / f"{name}.txt").read_text("utf-8")
    if name.startswith("BSD"):
        # Older copies name the holders alike in both places, and many state the licence's name or reserve all rights.
        texts = [text, text.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"),
                 text.replace("COPYRIGHT HOLDER OR", "COPYRIGHT HOLDERS OR"),
                 text.replace("copyright holder", "University").replace("COPYRIGHT HOLDERS", "REGENTS")
                 .replace("COPYRIGHT HOLDER", "REGENTS")]
        clauses = name.split("-")[1]
        return [head + body for body in texts for rights in ("", "All rights reserved.\n")
                for head in (rights, f"BSD {clauses}-Clause License\n{rights}")]
    texts = [text]
    if _TERMS_END in text:
        # The advice on how to apply the terms is often left off, or its copyright line filled in.
        terms = text[:text.index(_TERMS_END)]
        texts += [terms, terms + _TERMS_END, text.replace("Copyright [yyyy] [name of copyright owner]", "")]
    if name == "GPL-2.0":
        texts += [t.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                            "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA") for t in texts]
    return texts


for _name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MPL-2.0", "CC-BY-SA-4.0", "CC0-1.0"):
    KNOWN_TEXTS[_name] += _full_texts(_name)
