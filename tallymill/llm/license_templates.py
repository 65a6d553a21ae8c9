"""The names and standard notices of common public licenses, in their published wording."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license `text` to match, with a unique template `name` and the `label` of the license it identifies."""

    name: str
    label: str
    text: str


def make_phrase_templates(labels_by_phrase: dict[str, str]) -> tuple[Template, ...]:
    """Build one template per phrase, using the phrase as both its name and its text."""
    return tuple(
        Template(phrase, label, phrase) for phrase, label in labels_by_phrase.items()
    )


COMMON_LICENSE_NAMES = make_phrase_templates(
    {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
)

ADDITIONAL_LICENSE_NAMES = make_phrase_templates(
    {
        "all rights reserved": "all-rights-reserved",
        "bsd license": "bsd",
        "cc by nc": "cc-by-nc",
        "cc by nd": "cc-by-nd",
        "cc by sa": "cc-by-sa",
        "cc0 1.0": "cc0",
        "creative commons attribution": "cc-by",
        "creative commons attribution noncommercial": "cc-by-nc",
        "creative commons attribution sharealike": "cc-by-sa",
        "gnu affero general public license": "agpl",
        "gnu free documentation license": "gfdl",
        "gnu lesser general public license": "lgpl",
        "mozilla public license": "mpl",
    }
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as
    published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
    binary, for any purpose, commercial or non-commercial, and by any means."""

NOTICES = (
    Template(
        "agpl notice", "agpl", _GNU_NOTICE.format("GNU Affero General Public License")
    ),
    Template("apache notice", "apache", _APACHE_NOTICE),
    Template("bsd grant", "bsd", _BSD_GRANT),
    Template("gpl notice", "gpl", _GNU_NOTICE.format("GNU General Public License")),
    Template("isc grant", "isc", _ISC_GRANT),
    Template(
        "lgpl notice", "lgpl", _GNU_NOTICE.format("GNU Lesser General Public License")
    ),
    Template("mit grant", "mit", _MIT_GRANT),
    Template("mpl notice", "mpl", _MPL_NOTICE),
    Template("unlicense grant", "unlicense", _UNLICENSE_GRANT),
)

DEFAULT_TEMPLATES = COMMON_LICENSE_NAMES + ADDITIONAL_LICENSE_NAMES + NOTICES
