"""Words that announce the common licences, and what tells those of one family apart.

Licences are named by their SPDX identifiers.  A notice is the text that a licence asks
authors to put into their files, its title, a paragraph that only it has, or a short statement.
"""

from __future__ import annotations

_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
          "and associated documentation files (the \"Software\"), to deal in the Software without restriction")
_APACHE_TERMS = ("you may not use this file except in compliance with the License. "
                 "You may obtain a copy of the License at")
_ISC_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
              "fee is hereby granted")
_BINARY_FORM = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                "and the following disclaimer in the documentation and/or other materials provided with the "
                "distribution. ")
_GNU_TERMS = "you can redistribute it and/or modify it under the terms of the GNU {} Public License "
_GNU = (
    ("GPL", "General", "2.0", "June 1991"),
    ("GPL", "General", "3.0", "29 June 2007"),
    ("LGPL", "Library General", "2.0", "June 1991"),
    ("LGPL", "Lesser General", "2.1", "February 1999"),
    ("LGPL", "Lesser General", "3.0", "29 June 2007"),
    ("AGPL", "Affero General", "3.0", "19 November 2007"),
)
"""Short name, name, version and date of the GNU licences."""
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _version(number: str) -> str:
    """Pattern of a version: 2.0 is also written 2, but 2.1 is neither."""
    major, minor = number.split(".")
    return rf"(?:version |v ?)?{major}" + (r"\b(?: 0\b|(?! \d\b))" if minor == "0" else rf" {minor}\b")


def _gnu_mark(name: str, number: str, later: bool) -> str:
    """Pattern of the name and version of a GNU licence, with or without later versions."""
    name, version = rf"gnu {name.lower()} public licen[cs]e", _version(number).replace(")?", ")", 1)
    between = r"(?: (?!gnu\b|(?:version|v) ?\d)\S+){0,12}"
    others = r"(?: (?:version|v) ?\d(?: \d)?(?: of the licen[cs]e)? (?:or|and)(?: at your option)?)*"
    option = r"(?: of the (?:gnu [a-z ]{0,20}public )?licen[cs]e)?(?: as published by the free software foundation)?" \
             r" or (?:at your option )?(?:any )?(?:later|newer)\b"
    return rf"(?:{name}{between}{others} {version}|{version} of the {name})" + (option if later else f"(?!{option})")


def _gnu_notices() -> list[tuple[str, str]]:
    out = []
    for short, name, number, date in _GNU:
        licence, version, terms = f"{short}-{number}", number.removesuffix(".0"), _GNU_TERMS.format(name)
        out += [
            (licence, f"GNU {name} Public License Version {version}, {date}"),
            (licence, f"{terms}version {version} as published by the Free Software Foundation."),
            (licence, f"{terms}as published by the Free Software Foundation; version {version} of the License."),
            (f"{licence}-or-later", f"{terms}as published by the Free Software Foundation, either version {version} "
                                    "of the License, or (at your option) any later version."),
        ]
        for written in dict.fromkeys((f"version {version}", f"v{version}", f"version {number}", f"v{number}")):
            out += [(licence, f"Licensed under the GNU {name} Public License, {written}"),
                    (f"{licence}-or-later", f"Licensed under the GNU {name} Public License, {written} or later")]
    return out


def _creative_commons_notices() -> list[tuple[str, str]]:
    out = []
    for short, name in _CREATIVE_COMMONS.items():
        for number, reach in (("4.0", "International"), ("3.0", "Unported")):
            out += [(f"CC-{short}-{number}", f"Creative Commons {name} {number} {reach}"),
                    (f"CC-{short}-{number}", f"{'under ' * (short == 'BY')}CC {short} {number}")]
    return out


NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", _APACHE_TERMS),
    ("MIT", "Released under the MIT License."),
    ("MIT", _GRANT),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("ECL-2.0", f"Licensed under the Educational Community License, Version 2.0 (the \"License\"); {_APACHE_TERMS}"),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "Available under the MIT License."),
    ("MIT-0", f"{_GRANT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
              "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
              "to do so. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND"),
    ("NCSA", _GRANT.replace("deal in", "deal with")),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Released under the ISC License."),
    ("0BSD", f"{_ISC_GRANT}. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("BSD-2-Clause", f"{_BINARY_FORM}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND "
                     "ANY EXPRESS OR IMPLIED WARRANTIES"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", f"{_BINARY_FORM}Neither the name of the copyright holder nor the names of its contributors may be "
                     "used to endorse or promote products derived from this software without specific prior written "
                     "permission."),
    ("BSD-3-Clause", f"{_BINARY_FORM}The name of the author may not be used to endorse or promote products derived "
                     "from this software without specific prior written permission."),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following "
                     "acknowledgement: This product includes software developed by"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); "
                f"{_APACHE_TERMS}"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at"),
    ("CDDL-1.0", "subject to the terms of the Common Development and Distribution License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("BSL-1.0", "under the Boost Software License, Version 1.0"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions"),
    ("Artistic-2.0", "under the Artistic License 2.0"),
    ("WTFPL", "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and "
              "changing it is allowed as long as the name is changed."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    *((f"GFDL-{number}-or-later", "Permission is granted to copy, distribute and/or modify this document under the "
                                  f"terms of the GNU Free Documentation License, Version {number} or any later version")
      for number in ("1.2", "1.3")),
    *_gnu_notices(),
    *_creative_commons_notices(),
)
"""Licence (SPDX identifier) and the words that announce it."""

MARKS = {
    "MIT": "mit licen[cs]e|deal in the software",
    "MIT-0": "furnished to do so the software",
    "NCSA": "deal with the software",
    "ISC": "isc licen[cs]e|granted provided that",
    "0BSD": "granted the software",
    "BSD-2-Clause": "2 clause|distribution this software",
    "BSD-3-Clause": r"3 clause|distribution (?:\S+ )?(?:neither )?the names?\b",
    "ECL-2.0": "educational community",
    "GFDL-1.2-or-later": f"free documentation licen[cs]e {_version('1.2')}",
    "GFDL-1.3-or-later": f"free documentation licen[cs]e {_version('1.3')}",
    "MPL-1.1": f"mozilla public licen[cs]e {_version('1.1')}",
    "MPL-2.0": f"mozilla public licen[cs]e {_version('2.0')}",
    "EPL-1.0": f"eclipse public licen[cs]e {_version('1.0')}",
    "EPL-2.0": f"eclipse public licen[cs]e {_version('2.0')}",
    **{f"{short}-{number}{'-or-later' * later}": _gnu_mark(name, number, later)
       for short, name, number, _ in _GNU for later in (False, True)},
}
"""What a place must say to announce a licence that has relatives: a pattern over its words in
lower case with single spaces between them."""
