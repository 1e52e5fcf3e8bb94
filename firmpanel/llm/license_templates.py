"""Names and standard notice templates used to detect common licences."""

from itertools import product

# (label, phrase) pairs, reported as mentions wherever the words appear consecutively.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# The six Creative Commons licences and the spelling variants of their conditions.
_CC_CODES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_CONDITIONS = {
    "by": ("Attribution",),
    "sa": ("ShareAlike", "Share Alike"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "nc": ("NonCommercial", "Non Commercial"),
}

# The titles of the GNU licences.
_GNU_TITLES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}

# SPDX identifier prefixes, without the version suffix.
_SPDX_STEMS = ("GPL", "LGPL", "AGPL", "Apache", "MIT", "ISC", "MPL", "Unlicense")

# Short names that must match word for word. Only the longest match at each position is used.
NAMES = (
    *_GNU_TITLES.items(),
    ("lgpl", "GNU Library General Public License"),
    ("mpl", "Mozilla Public License"),
    ("bsd-2-clause", "BSD-2-Clause"),
    ("bsd-3-clause", "BSD-3-Clause"),
    ("cc0", "CC0 1.0"),
    ("all-rights-reserved", "All rights reserved"),
    *((stem.lower(), f"SPDX-License-Identifier: {stem}") for stem in _SPDX_STEMS),
    *((f"cc-{code}", f"CC {code}") for code in _CC_CODES),
    *((f"cc-{code}", f"creativecommons.org/licenses/{code}") for code in _CC_CODES),
    *(
        (f"cc-{code}", f"Creative Commons {' '.join(conditions)}")
        for code in _CC_CODES
        for conditions in product(*map(_CC_CONDITIONS.get, code.split("-")))
    ),
)

# Standard licence notices, split into parts at the points where copies are often truncated.
_GNU_NOTICE = (
    """This program is free software: you can redistribute it and/or modify it under the terms of
    the {title} as published by the Free Software Foundation""",
    """either version 3 of the License, or (at your option) any later version. This program is
    distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for
    more details.""",
)
_APACHE_NOTICE = (
    "Licensed under the Apache License, Version 2.0",
    """(the "License"); you may not use this file except in compliance with the License. You may
    obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    """Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied.""",
)
_MIT_NOTICE = (
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files, to deal in the Software without restriction""",
    """including without limitation the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
    furnished to do so, subject to the following conditions: The above copyright notice and this
    permission notice shall be included in all copies or substantial portions of the Software.""",
)
_BSD_NOTICE = (
    """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:""",
    """Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
)
_ISC_NOTICE = (
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted""",
    "provided that the above copyright notice and this permission notice appear in all copies.",
)
_MPL_NOTICE = (
    "This Source Code Form is subject to the terms of the Mozilla Public License",
    "v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
)
_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain.",
    """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,
    either in source code form or as a compiled binary, for any purpose, commercial or
    non-commercial, and by any means.""",
)


def _notice_prefixes(notice: tuple[str, ...]) -> list[str]:
    return [" ".join(notice[: i + 1]) for i in range(len(notice))]


# (label, text) pairs of notices, fuzzy-matched to tolerate minor rewording.
TEMPLATES = (
    *(
        (label, text.format(title=title))
        for label, title in _GNU_TITLES.items()
        for text in _notice_prefixes(_GNU_NOTICE)
    ),
    *product(["apache"], [*_notice_prefixes(_APACHE_NOTICE), _APACHE_NOTICE[-1]]),
    *product(["mit"], _notice_prefixes(_MIT_NOTICE)),
    *zip(["bsd", "bsd-2-clause", "bsd-3-clause"], _notice_prefixes(_BSD_NOTICE)),
    *product(["isc"], _notice_prefixes(_ISC_NOTICE)),
    *product(["mpl"], _notice_prefixes(_MPL_NOTICE)),
    *product(["unlicense"], _notice_prefixes(_UNLICENSE_NOTICE)),
)
