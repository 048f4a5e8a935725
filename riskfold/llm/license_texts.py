"""Licence texts and spellings that count as equal."""

import re
from importlib.resources import files

# British and other spellings, and the word each is compared as.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze",
    "artefact": "artifact", "authorisation": "authorization", "authorised": "authorized",
    "cancelled": "canceled", "catalogue": "catalog", "centre": "center", "favour": "favor",
    "fulfil": "fulfill", "initialise": "initialize", "judgement": "judgment", "labour": "labor",
    "licence": "license", "licenced": "licensed", "licences": "licenses", "merchantibility": "merchantability",
    "organisation": "organization", "organisations": "organizations", "practise": "practice",
    "programme": "program", "recognise": "recognize", "sub license": "sublicense",
    "non commercial": "noncommercial", "per cent": "percent", "whilst": "while", "wilful": "willful",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "https": "http",
}

_MIT_BODY = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_BODY = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ZLIB_BODY = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.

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

# Addresses of the Free Software Foundation, which its licences were printed with over the years.
_FSF_ADDRESS = re.compile(r"51\s+Franklin\s+St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA")
_FSF_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                  "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
                  "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# SPDX identifier: the texts that stand for it, with and without a title, and common one-line notices.
# Longer texts are in license_files, one file for each identifier.
LICENSE_TEXTS = {
    "MIT": [_MIT_BODY, "MIT License\n\n" + _MIT_BODY, "The MIT License (MIT)\n\n" + _MIT_BODY,
            "Released under the MIT License."],
    "ISC": [_ISC_BODY + "\n\n" + _ISC_WARRANTY, "ISC License\n\n" + _ISC_BODY + "\n\n" + _ISC_WARRANTY],
    "BSD-2-Clause": [_BSD_CONDITIONS + "\n\n" + _BSD_WARRANTY,
                     "BSD 2-Clause License\n\n" + _BSD_CONDITIONS + "\n\n" + _BSD_WARRANTY],
    "BSD-3-Clause": [_BSD_CONDITIONS + "\n\n" + _BSD_ENDORSEMENT + "\n\n" + _BSD_WARRANTY,
                     "BSD 3-Clause License\n\n" + _BSD_CONDITIONS + "\n\n" + _BSD_ENDORSEMENT + "\n\n"
                     + _BSD_WARRANTY],
    "Zlib": [_ZLIB_BODY, "zlib License\n\n" + _ZLIB_BODY],
    "Apache-2.0": [_APACHE_NOTICE, "Licensed under the Apache License, Version 2.0."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}


def whole_texts() -> dict[str, list[str]]:
    """The texts in ``license_files`` by SPDX identifier, each also without its appendix and with other addresses.

    The text of a GNU licence does not tell whether later versions may be used, so "only" is named.
    """
    found = {}
    for file in files("riskfold.llm").joinpath("license_files").iterdir():
        text = file.read_text(encoding="utf-8")
        forms = [text] + [_FSF_ADDRESS.sub(a, text) for a in _FSF_ADDRESSES if _FSF_ADDRESS.search(text)]
        forms += [f.replace("GNU Lesser", "GNU Library") for f in forms if file.name == "GPL-2.0-only.txt"]
        forms += [f[:f.index(_END_OF_TERMS) + end] for f in forms if _END_OF_TERMS in f for end in (0, len(_END_OF_TERMS))]
        found[file.name.removesuffix(".txt")] = list(dict.fromkeys(forms))
    return found
