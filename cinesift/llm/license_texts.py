"""Texts of common licences and the notices that name a licence.

Long licences are files in the folder ``licenses``, named after the licence.
Names and years of copyright holders do not matter: scans ignore those lines.
"""

import re
from collections.abc import Iterator
from importlib.resources import files

_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_MIT_END = f"The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n\n{_NO_WARRANTY}"

#: (licence, usual title lines, text without a title) of short licences.
_SHORT = (
    ("MIT", ("MIT License", "The MIT License", "The MIT License (MIT)"), f"{_PERMISSION}\n\n{_MIT_END}"),
    ("MIT-0", ("MIT No Attribution", "MIT No Attribution License"), f"{_PERMISSION.replace(', subject to the following conditions:', '.')}\n\n{_NO_WARRANTY}"),
    ("BSD-2-Clause", ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'), f"{_BSD_START}\n\n{_BSD_END}"),
    (
        "BSD-3-Clause",
        ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
        f"{_BSD_START}\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n\n{_BSD_END}",
    ),
    ("ISC", ("ISC License", "The ISC License", "ISC License (ISC)"), f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_END}"),
    ("0BSD", ("BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero-Clause License"), f"{_ISC_GRANT}.\n\n{_ISC_END}"),
)
#: Where a long licence's text begins after its title, and where its instructions for use begin.
_BODY = re.compile(r"^[ \t]*(?:TERMS AND CONDITIONS FOR USE|Copyright \(C\)|1\. Definitions|CREATIVE COMMONS CORPORATION|Preamble|Redistribution)", re.M)
_APPENDIX = re.compile(r"^[ \t]*(?:APPENDIX: How|Appendix: How|How to Apply These|ADDENDUM: How|EXHIBIT A|Exhibit A)", re.M)
#: The address in GNU licences, and the one that older copies have.
_ADDRESS = re.compile(r"51 Franklin (?:Street|St), Fifth Floor,(\s+)Boston,(\s+)MA(\s+)02110-1301")
_OLD_ADDRESS = r"59 Temple Place, Suite 330,\1Boston,\2MA\g<3>02111-1307"


def _short_texts() -> Iterator[tuple[str, str]]:
    for name, titles, text in _SHORT:
        yield from ((name, f"{title}\n\n{text}") for title in titles)
        yield name, text


def _long_texts() -> Iterator[tuple[str, str]]:
    """Each long licence with and without its title and its instructions for use."""
    for file in sorted(files("cinesift.llm").joinpath("licenses").iterdir(), key=lambda file: file.name):
        text = file.read_text(encoding="utf-8")
        end = _APPENDIX.search(text)
        for part in {text, text[: end.start()] if end else text}:
            for whole in {part, _ADDRESS.sub(_OLD_ADDRESS, part)}:
                yield file.name.removesuffix(".txt"), whole
                yield file.name.removesuffix(".txt"), whole[_BODY.search(whole).start() :]


#: (licence, text) of whole licences and of notices that are a line of their own.
LICENSE_TEXTS = (
    *_short_texts(),
    *_long_texts(),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
)

#: Spellings that count as equal, also within longer words: (other, usual).
EQUAL_SPELLINGS = (
    ("licence", "license"),
    ("merchantibility", "merchantability"),
    ("non infringement", "noninfringement"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("judgement", "judgment"),
    ("acknowledgement", "acknowledgment"),
    ("wilful", "willful"),
    ("https", "http"),
)
