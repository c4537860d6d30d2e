"""Templates for the text of common licenses and their standard notices.

Each entry pairs a label, usually the lowercase SPDX identifier, with a template for ``automata``.
"""


def optional(text: str) -> str:
    return f"<<beginOptional>> {text} <<endOptional>>"


def one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


NAME_PLACEHOLDER = '<<var;name="name";match=".+">>'

_LICENSE = one_of("license", "licence")
_THIS_WORK = one_of(
    "This program", "This library", "This file", "This software", "This work"
)
_GRANTED = one_of(
    "licensed", "licenced", "released", "distributed", "available", "published"
)
_LICENSED_UNDER = (
    f"{_GRANTED} under {optional('the terms of')} {optional(one_of('the', 'a', 'an'))}"
)
_URL_SCHEME = one_of("http", "https")

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this
    {one_of("software", "source file")} and associated documentation files (the "Software"), to deal
    in the Software without restriction, including without limitation the rights to use, copy,
    modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {optional("including the next paragraph")}
    shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {NAME_PLACEHOLDER} BE LIABLE FOR ANY
    CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
    FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
    Permission to use, copy, modify, and {optional("or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {NAME_PLACEHOLDER} {one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN
    NO EVENT SHALL {NAME_PLACEHOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
    ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {optional("1.")} Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
    {optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution.
"""
_BSD_ENDORSEMENT = f"""
    {optional("3.")} {one_of("Neither the name of", "The name of", "The names of")} {NAME_PLACEHOLDER} may
    {optional("not")} be used to endorse or promote products derived from this software without
    specific prior written permission.
"""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {NAME_PLACEHOLDER} "AS IS" AND ANY {one_of("EXPRESS", "EXPRESSED")} OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
    FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {NAME_PLACEHOLDER} BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
    TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ZLIB = f"""
    This software is provided 'as-is', without any express or implied warranty. In no event will
    {NAME_PLACEHOLDER} be held liable for any damages arising from the use of this software.
    Permission is granted to anyone to use this software for any purpose, including commercial
    applications, and to alter it and redistribute it freely, subject to the following restrictions:
    {optional("1.")} The origin of this software must not be misrepresented; you must not claim that
    you wrote the original software. If you use this software in a product, an
    {one_of("acknowledgment", "acknowledgement")} in the product documentation would be appreciated
    but is not required.
    {optional("2.")} Altered source versions must be plainly marked as such, and must not be
    misrepresented as being the original software.
    {optional("3.")} This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = f"""
    {one_of("Licensed", "licenses this file to you")} under the Apache License, Version 2.0 (the
    "License"); you may not use this {one_of("file", "work", "software")} except in compliance with
    the License. You may obtain a copy of the License at
    {_URL_SCHEME}://www.apache.org/licenses/LICENSE-2.0
"""

_MOZILLA_HEADER = f"""
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    {_URL_SCHEME}://mozilla.org/MPL/2.0/.
"""

# GNU licenses as (label, qualifier between "GNU" and "General", version).
_GNU_LICENSES = (
    ("gpl-2.0", "", "2.0"),
    ("gpl-3.0", "", "3.0"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3.0"),
    ("agpl-3.0", "Affero", "3.0"),
)

# Full names of the Creative Commons license conditions, and their valid combinations.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": one_of("NonCommercial", "Non-Commercial"),
    "nd": one_of("NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": one_of("ShareAlike", "Share Alike"),
}
_CC_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")


def _version(version: str) -> str:
    major, minor = version.split(".")
    major_pattern = one_of(f"version {major}", f"v {major}", f"v{major}", major)
    return f"{major_pattern} {optional(minor) if minor == '0' else minor}"


def _gnu_templates(label: str, qualifier: str, version: str) -> list[tuple[str, str]]:
    title = f"GNU {qualifier} General Public License"
    header = f"""
        {optional(_THIS_WORK)} is free software: you can redistribute it and/or modify it under the
        terms of the {title} as published by the Free Software Foundation, {optional("either")}
        {_version(version)} {optional("of the License")}
        {optional("or (at your option) any later version")}
    """
    return [(label, header), (label, f"{_LICENSED_UNDER} {title} {_version(version)}")]


def _creative_commons_templates(variant: str) -> list[tuple[str, str]]:
    # Require a suffix, or each license would also match the templates with fewer conditions.
    suffix = one_of("1 0", "2 0", "2 5", "3 0", "4 0", "license", "licence")
    title = " ".join(_CC_CONDITIONS[condition] for condition in variant.split("-"))
    templates = (
        f"{optional(_LICENSED_UNDER)} CC {variant} {suffix}",
        f"{optional(_LICENSED_UNDER)} Creative Commons {title} {suffix}",
        f"creativecommons.org/licenses/{variant}/{suffix}",
    )
    return [(f"cc-{variant}", template) for template in templates]


_BASE_TEMPLATES = [
    ("mit", _MIT),
    ("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    ("isc", _ISC),
    ("isc", f"{_LICENSED_UNDER} ISC {_LICENSE}"),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("zlib", _ZLIB),
    ("apache-2.0", _APACHE_HEADER),
    ("apache-2.0", f"{_LICENSED_UNDER} Apache {optional(_LICENSE)} {_version('2.0')}"),
    ("mpl-2.0", _MOZILLA_HEADER),
    ("mpl-2.0", f"{_LICENSED_UNDER} Mozilla Public License {_version('2.0')}"),
    *(template for entry in _GNU_LICENSES for template in _gnu_templates(*entry)),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", f"{optional(_LICENSED_UNDER)} CC0 1.0 {optional('Universal')}"),
]

TEMPLATES = (
    *_BASE_TEMPLATES,
    *((label, f"SPDX-License-Identifier: {label}") for label in dict(_BASE_TEMPLATES)),
    *(
        template
        for variant in _CC_VARIANTS
        for template in _creative_commons_templates(variant)
    ),
    ("all-rights-reserved", "All rights reserved."),
)
