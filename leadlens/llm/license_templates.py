"""Templates for common license texts and license notices, labelled by SPDX identifier.

``[[...]]`` is optional, ``<<name:N>>`` is a wildcard that matches up to N words, and all other words are mandatory.
"""

_UNDER_TERMS_PREFIX = "under [[the terms of]] [[the]] [[a]]"
_GNU_GRANT = """you can redistribute it and/or modify it under the terms of the GNU {family} General Public License
    as published by the Free Software Foundation, [[either]] version {version}"""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: <<bullet:1>> Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. <<bullet:1>> Redistributions in binary
    form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """<<bullet:1>> Neither the name of <<holder:12>> nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of <<subject:10>> to deal
    in the <<subject:2>> without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the <<subject:2>> and to permit persons to whom the
    <<subject:3>> furnished to do so, subject to the following conditions: The above copyright notice and this
    permission notice [[(including the next paragraph)]] shall be included in all copies or substantial portions"""
_ISC_GRANT = """Permission to use, copy, modify, and [[or]] distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_GNU_LICENSES = (
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
)
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    ("mit", _MIT_GRANT),
    ("mit", f"{_UNDER_TERMS_PREFIX} MIT License"),
    ("isc", _ISC_GRANT),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED"),
    ("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    (
        "apache-2.0",
        f"{_UNDER_TERMS_PREFIX} Apache [[Software]] License, [[Version]] 2.0",
    ),
    ("mpl-2.0", "Mozilla Public License, [[v.]] [[Version]] 2.0"),
    ("unlicense", "free and unencumbered software released into the public domain"),
    ("cc0-1.0", "CC0 1.0"),
    ("proprietary", "Copyright <<years and holder:12>> All rights reserved"),
    *(
        (label, _GNU_GRANT.format(family=family, version=version))
        for label, family, version in _GNU_LICENSES
    ),
    *(
        (
            label,
            f"{_UNDER_TERMS_PREFIX} GNU {family} General Public License, [[version]] {version}",
        )
        for label, family, version in _GNU_LICENSES
    ),
    *(
        (f"cc-{code}-{version}", f"{name} {version}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {code}", f"Creative Commons {terms}")
        for version in ("3.0", "4.0")
    ),
)

# Short phrases that indicate a license family but not a specific license.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
