"""Templates for common licenses and their notices, written in `license_automata` markup."""

from typing import NamedTuple

# Confidence that a license applies, depending on whether its name, a notice or its terms matched.
CONFIDENCE = {"name": 0.5, "notice": 0.8, "terms": 1.0}


class Template(NamedTuple):
    """A text pattern that identifies the license `label`. `kind` is a key of CONFIDENCE."""

    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*words: str) -> str:
    return f"<<var;name=choice;words=1-1;match={'|'.join(words)}>>"


_LICENSE = _one_of("license", "licence")
_GRANTED = _one_of(
    "licensed", "licenced", "released", "distributed", "available", "published"
)
_UNDER = f"under {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
_BULLET = "<<var;name=bullet;words=0-1;match=[0-9a-d]>>"
_OWNER = "<<var;name=owner;words=1-12>>"
_VERSION = (
    "<<var;name=version;words=1-1;match=[1-4]>> <<var;name=minor;words=1-1;match=[05]>>"
)

_MIT_TERMS = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    <<var;name=work;words=1-12>> to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the Software.
    <<beginOptional>> THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
    IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
    PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {_OWNER} BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
    <<endOptional>>"""

_ISC_TERMS = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_OWNER} nor the names of {_optional("its")} contributors may be
    used to endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = f' THIS SOFTWARE IS PROVIDED {_optional("BY " + _OWNER)} "AS IS"'

_APACHE_HEADER = """
    under the Apache License, Version 2.0 (the "License"); you may not use
    <<var;name=work;words=1-6>> except in compliance with the License."""

_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_NAMES = {
    "gpl": f"GNU General Public {_LICENSE}",
    "lgpl": f"GNU {_one_of('lesser', 'library')} General Public {_LICENSE}",
    "agpl": f"GNU Affero General Public {_LICENSE}",
}

_NO_DERIVATIVES = _one_of("noderivatives", "noderivs")
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": f"Attribution-{_NO_DERIVATIVES}",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": f"Attribution-NonCommercial-{_NO_DERIVATIVES}",
}

STANDARD_TEMPLATES = (
    Template("mit", "name", "MIT License"),
    Template("apache", "name", "Apache License"),
    Template("gpl", "name", "General Public License"),
    Template("mit", "notice", f"{_GRANTED} {_UNDER} MIT {_LICENSE}"),
    Template("mit", "terms", _MIT_TERMS),
    Template("isc", "terms", _ISC_TERMS),
    Template("bsd-2-clause", "terms", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "terms", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
    Template(
        "apache-2.0",
        "notice",
        f"{_GRANTED} {_UNDER} Apache {_LICENSE} {_optional('Version')} 2.0",
    ),
    Template("apache-2.0", "terms", _APACHE_HEADER),
    Template("mpl-2.0", "terms", _MOZILLA_HEADER),
    Template("unlicense", "terms", _UNLICENSE),
    Template("cc0-1.0", "notice", f"CC0 1.0 {_optional('Universal')}"),
    Template("all-rights-reserved", "notice", "All rights reserved."),
    *(
        Template(
            f"{family}-{version}",
            "notice",
            f"{_UNDER} {name} {_optional('as published by the Free Software Foundation')}"
            f" {_optional('either')} {_optional('version')} {_one_of(version, 'v' + version)}",
        )
        for family, name in _GNU_NAMES.items()
        for version in ("2", "3")
    ),
    *(
        Template(label, "notice", f"{wording} {_VERSION}")
        for label, name in _CREATIVE_COMMONS_NAMES.items()
        for wording in (label, f"Creative Commons {name}")
    ),
)
