"""Templates for common license texts and notices, written in the ``kernels.automata`` markup."""

# Phrases that indicate a license family without identifying a specific license.
MENTIONS = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

_LICENSE = "(license|licence)"
_GRANT_PHRASE = "(licensed|licenced|released|distributed|published|available) under [the terms of] [the|a|an]"
_SPDX_TAG = "SPDX-License-Identifier:"


def _version_markup(major: int, minor: int) -> str:
    return f"([version|v] {major}|v{major}) " + (str(minor) if minor else "[0]")


def _gnu_templates(
    label: str, name: str, major: int, minor: int
) -> list[tuple[str, str]]:
    publisher_clause = "[as published by the Free Software Foundation] [either]"
    patterns = [
        f"GNU {name} Public {_LICENSE} {publisher_clause} {_version_markup(major, minor)}",
        f"({_GRANT_PHRASE} [GNU]|{_SPDX_TAG}) ({label} {_version_markup(major, minor)}|{label}v{major} {minor or '[0]'})",
    ]
    return [(f"{label}-{major}.{minor}", pattern) for pattern in patterns]


# Creative Commons license conditions, keyed by abbreviation.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": "(NonCommercial|Non-Commercial)",
    "nd": "(NoDerivatives|NoDerivs|No Derivatives)",
    "sa": "(ShareAlike|Share Alike)",
}


def _creative_commons_template(conditions: str, version: str) -> tuple[str, str]:
    condition_names = " ".join(
        _CC_CONDITIONS[condition] for condition in conditions.split("-")
    )
    name_variants = f"CC {conditions}|Creative Commons {condition_names}|creativecommons.org/licenses/{conditions}"
    return (
        f"cc-{conditions}-{version}",
        f"({name_variants}) {version} [International|Unported] [{_LICENSE}]",
    )


NOTICES = [
    ("mit", f"({_GRANT_PHRASE} MIT {_LICENSE}|{_SPDX_TAG} MIT)"),
    (
        "apache-2.0",
        f"({_GRANT_PHRASE}|{_SPDX_TAG}) Apache [Software] [{_LICENSE}] {_version_markup(2, 0)}",
    ),
    ("mpl-2.0", f"(Mozilla Public {_LICENSE}|{_SPDX_TAG} MPL) {_version_markup(2, 0)}"),
    ("bsd-2-clause", f"({_GRANT_PHRASE}|{_SPDX_TAG}) BSD 2-Clause"),
    ("bsd-3-clause", f"({_GRANT_PHRASE}|{_SPDX_TAG}) BSD 3-Clause"),
    ("cc0-1.0", "(CC0|creativecommons.org/publicdomain/zero) 1.0"),
    *_gnu_templates("gpl", "General", 2, 0),
    *_gnu_templates("gpl", "General", 3, 0),
    *_gnu_templates("lgpl", "Lesser General", 2, 1),
    *_gnu_templates("lgpl", "Lesser General", 3, 0),
    *_gnu_templates("agpl", "Affero General", 3, 0),
    *(
        _creative_commons_template(conditions, version)
        for conditions in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for version in ("3.0", "4.0")
    ),
]

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: {bullet 0-1} Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. {bullet 0-1} Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED [BY {holder 1-12}] "AS IS"'

# The grant clauses of the full license texts.
LICENSE_TEXTS = [
    (
        "mit",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of {work 1-10}, to deal in
        the (Software|Materials) without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the (Software|Materials), and to
        permit persons to whom the (Software is|Materials are) furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [including the next paragraph] shall
        be included in all copies or substantial portions of the (Software|Materials).
        """,
    ),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    (
        "bsd-3-clause",
        _BSD_CONDITIONS + """
        {bullet 0-1} Neither the name of {holder 1-12} nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission.
        """ + _BSD_DISCLAIMER,
    ),
    (
        "isc",
        """
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        """,
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

TEMPLATES = [*MENTIONS, *NOTICES, *LICENSE_TEXTS]
