"""Notices by which texts and source files state their licence, with SPDX identifiers."""

NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names
        of its contributors may be used to endorse or promote products derived from this software without specific prior
        written permission."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version."""),
    ("GPL-2.0-or-later", """This program is free software; you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at
        your option) any later version."""),
    ("LGPL-3.0-or-later", """This library is free software: you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version."""),
    ("AGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)

# Separators of words, which may hold line breaks and comment marks.
_GAP = r"[\W_]+"


def _version(number: str) -> str:
    """Pattern of a version after a name: ``2.0``, ``v2``, ``, Version 2.0``."""
    major, minor = number.split(".")
    point = r"(?:\.0)?" if minor == "0" else rf"\.{minor}"
    return rf"(?:[\W_]*(?:version|ver|v)[\W_]*|[\s*#/,-]*){major}{point}(?!\.?\w)"


def _gnu_names() -> list[tuple[str, str]]:
    names = []
    for short, long, versions in (
        ("AGPL", "affero general public license", ("3.0",)),
        ("LGPL", "(?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
        ("GPL", "general public license", ("1.0", "2.0", "3.0")),
    ):
        name = rf"(?:gnu )?(?:{long}(?: {short})?|{short})"
        by = "(?: as published by the free software foundation)?(?: either)?"
        for number in versions:
            exact = name + by + _version(number) + "(?: of the license)?"
            # "v3+" has its plus sign right behind the number, so that it is no separator.
            later = r"(?:\+| or(?: at your option)?(?: any)? (?:later|newer)(?: version)?)"
            names.append((f"{short}-{number}-or-later", exact + later))
            names.append((f"{short}-{number}-only", exact + "(?: only)?"))
        names.append((f"{short}-{versions[0]}-or-later", name))  # without a version, any may be chosen
    return names


def _creative_commons_names() -> list[tuple[str, str]]:
    words = {
        "BY": "(?:by|attribution)", "SA": "(?:sa|share[\\W_]*alike)", "NC": "(?:nc|non[\\W_]*commercial)",
        "ND": "(?:nd|no[\\W_]*deriv(?:ative)?s?(?: works)?)",
    }
    return [
        (f"CC-{terms}-{number}", "(?:creative commons|cc) " + " ".join(words[t] for t in terms.split("-"))
         + _version(number) + "(?: (?:international|unported|generic))?")
        for terms in ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY")
        for number in ("4.0", "3.0", "2.5", "2.0", "1.0")
    ]


# Names by which a short notice calls a licence, as patterns in which a space stands for any separators.
# The first that fits counts.  A family whose version is not told has an identifier of its own.
# "Licence" is as good as "license".
NAMES = tuple((name, pattern.replace("license", "licen[sc]e").replace(" ", _GAP)) for name, pattern in (
    ("Apache-2.0", "apache(?: software)?(?: license)?" + _version("2.0")),
    ("LicenseRef-Apache", "apache(?: software)?"),
    ("BSD-2-Clause", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)"),
    ("BSD-3-Clause", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)"),
    ("LicenseRef-BSD", "bsd"),
    *_gnu_names(),
    ("MPL-2.0", "(?:mozilla public license|mpl)" + _version("2.0")),
    ("EPL-2.0", "(?:eclipse public license|epl)" + _version("2.0")),
    ("EPL-1.0", "(?:eclipse public license|epl)" + _version("1.0")),
    ("BSL-1.0", "boost software license(?:" + _version("1.0") + ")?"),
    ("CC0-1.0", "(?:creative commons (?:zero|cc0)|cc0)(?:" + _version("1.0") + ")?(?: universal)?"),
    *_creative_commons_names(),
    ("Unlicense", "unlicense"),
    ("Zlib", "zlib"),
    ("ISC", "isc"),
    ("MIT", "(?:mit(?: x11)?|expat)"),
))
