"""Known licence texts and notices, by SPDX identifier. Copyright statements, case,
punctuation and line breaks don't matter: texts are compared in canonical form.

Long licences are in `licence_files`. Each also counts without its appendix on how
to apply it, and with the addresses that its publisher had over the years.
"""

import pkgutil
import re

_PERMISSION = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _PERMISSION

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

SHORT_TEXTS = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
            + _ISC_DISCLAIMER),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted." + _ISC_DISCLAIMER),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_THIRD + _BSD_END),
]

FILES = ["Apache-2.0", "BSL-1.0", "CC0-1.0", "GFDL-1.2-only", "GFDL-1.3-only", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only",
         "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-1.1", "MPL-2.0", "Unlicense", "Zlib"]
_ADDRESS = r"51\s+Franklin\s+St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
              "675 Mass Ave, Cambridge, MA 02139, USA", "<https://fsf.org/>"]
_APPENDIX = r"\n\s*(?:APPENDIX: |ADDENDUM: |Appendix: )?How to (?:Apply|apply|use) (?:These|the|this) "

#: Names of licences in notices.
NAMES = {
    "MIT": ["MIT"], "ISC": ["ISC"], "0BSD": ["0BSD", "Zero-Clause BSD"], "Zlib": ["zlib"], "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "BSL-1.0": ["Boost Software License 1.0", "BSL 1.0"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0", "Apache Software License 2.0", "Apache 2"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"], "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL 1.0"], "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0"],
}
for _short, _long, _versions in (
        ("GPL", "General Public License", "1 2 3"), ("LGPL", "Lesser General Public License", "2.1 3"),
        ("AGPL", "Affero General Public License", "3"), ("GFDL", "Free Documentation License", "1.2 1.3")):
    for _v in _versions.split():
        _id = f"{_short}-{_v if '.' in _v else _v + '.0'}"
        NAMES[f"{_id}-only"] = [f"{name} {number}" for name in (f"GNU {_long}", f"GNU {_short}", _short)
                                for number in dict.fromkeys((_v, _id.rpartition("-")[2]))]
        NAMES[f"{_id}-or-later"] = [f"{name} {tail}" for name in NAMES[f"{_id}-only"]
                                    for tail in ("or later", "or any later version", "or (at your option) any later version")]
for _kind, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _v in ("3.0", "4.0"):
        NAMES[f"CC-{_kind}-{_v}"] = [f"CC {_kind} {_v}", f"Creative Commons {_long} {_v}", f"Creative Commons {_kind} {_v}",
                                     *(f"Creative Commons {_long} {_v} {area}" for area in ("International", "Unported"))]
_HEADERS = [("Apache-2.0", "Apache-2.0", r"Licensed under the Apache License, Version 2\.0 \(the.*\Z"),
            ("MPL-2.0", "MPL-2.0", r"This Source Code Form is subject to the terms.*?/MPL/2\.0/\."),
            *((f"{i}-only", f"{i}-or-later", r"This (?:program|library) is free software[:;] you can redistribute.*?(?=\n\s*Also add)")
              for i in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1"))]


def _file(licence: str) -> str:
    return pkgutil.get_data(__package__, f"licence_files/{licence}.txt").decode("utf-8")


def _addressed(text: str) -> list[str]:
    return [re.sub(_ADDRESS, address, text) for address in _ADDRESSES] if re.search(_ADDRESS, text) else [text]


def full_texts() -> list[tuple[str, str]]:
    """(licence, text) of whole licences."""
    long = []
    for licence in FILES:
        text = _file(licence)
        for form in dict.fromkeys((text, re.split(_APPENDIX, text)[0])):
            long += [(licence, t) for t in _addressed(form)]
    return SHORT_TEXTS + long


def notices() -> list[tuple[str, str]]:
    """(licence, text) of the headers that licences ask for, and of one-line notices."""
    found = [(licence, t) for source, licence, header in _HEADERS
             for t in _addressed(re.search(header, _file(source), re.S)[0])]
    return found + [(licence, f"Licensed under {name}{tail}") for licence, names in NAMES.items() for name in names
                    for tail in ("", " License")]


KNOWN_TEXTS = full_texts() + notices()
