"""Licence texts and standard notices as ``(label, template)`` pairs; see ``licenses`` for the markup."""

# Literal phrases that count as a match anywhere in a text.
LICENSE_PHRASES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


_COPYRIGHT_HOLDER = '<<var;name="holder";match=".+">>'
_BULLET = _optional(_one_of("1", "2", "3", "a", "b", "c"))
_LICENSE = _one_of("License", "Licence")
_SOFTWARE = _one_of("Software", "Materials")

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
{_optional("or")} associated documentation files (the "{_SOFTWARE}"), to deal in the {_SOFTWARE} without
restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the {_SOFTWARE}, and to permit persons to whom the {_SOFTWARE}
{_one_of("is", "are")} furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
shall be included in all copies or substantial portions of the {_SOFTWARE}.
"""

_ISC = f"""
Permission to use, copy, modify, and {_optional("or")} distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = f"""
{_BULLET} Neither the name of {_COPYRIGHT_HOLDER} nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_COPYRIGHT_HOLDER} "AS IS"'


def _gnu_templates(
    label: str, variant: str, version: str
) -> tuple[tuple[str, str], ...]:
    name = f"GNU {variant} General Public {_LICENSE}"
    publisher = _optional("as published by the Free Software Foundation")
    return (
        (
            label,
            f"{name} {publisher} {_optional('either')} {_one_of(f'version {version}', f'v{version}')}",
        ),
        (label, f"SPDX-License-Identifier: {label}"),
    )


TEMPLATES = (
    ("mit", _MIT),
    (
        "mit",
        f"under {_optional('the terms of')} the {_optional('Expat')} MIT {_LICENSE}",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-2-clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("bsd-3-clause", "SPDX-License-Identifier: BSD-3-Clause"),
    (
        "apache-2",
        f"Apache {_optional('Software')} {_LICENSE} {_one_of('Version 2', 'v2', '2.0')}",
    ),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    *_gnu_templates("gpl-2", "", "2"),
    *_gnu_templates("gpl-3", "", "3"),
    *_gnu_templates("lgpl-2", _one_of("Lesser", "Library"), "2"),
    *_gnu_templates("lgpl-3", "Lesser", "3"),
    *_gnu_templates("agpl-3", "Affero", "3"),
    ("mpl-2", f"Mozilla Public {_LICENSE} {_optional(_one_of('v.', 'Version'))} 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0 " + _optional("Universal")),
    (
        "cc-by",
        f"{_one_of('CC BY', 'Creative Commons Attribution')} {_one_of('2.0', '3.0', '4.0')}",
    ),
    ("cc-by-sa", _one_of("CC BY-SA", "Creative Commons Attribution-ShareAlike")),
    ("cc-by-nd", _one_of("CC BY-ND", "Creative Commons Attribution-NoDerivatives")),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    (
        "all-rights-reserved",
        _optional(f"Copyright {_COPYRIGHT_HOLDER}") + "All rights reserved.",
    ),
)
