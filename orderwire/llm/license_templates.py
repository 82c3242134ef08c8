"""Text of common licenses and notices, as (label, template) pairs for ``licenses.scan_licenses``."""

# Short phrases that suggest license terms wherever they appear.
KEY_PHRASES = (
    ("cc-by", "CC BY"),
    ("gpl", "General Public License"),
    ("reserved", "All rights reserved"),
)

_LICENSED_UNDER = '<<var;name="verb";match="licensed|released|distributed|published|available">> under'
_LICENSED_UNDER_THE = f"{_LICENSED_UNDER} <<beginOptional>>the terms of<<endOptional>> <<beginOptional>>the<<endOptional>>"

# SPDX identifiers recognized after the tag. Suffixes such as "-only" are not distinguished.
SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_IDENTIFIERS = """0BSD AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 EPL-2.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1
LGPL-3.0 MIT MIT-0 MPL-2.0 Unlicense Zlib""".split()

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name="work">> to deal
in the <<var;name="noun";match="Software|Materials">> without restriction, including
<<beginOptional>>without limitation<<endOptional>> the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the <<var;name="noun";match="Software|Materials">>, and to permit persons to whom
the <<var;name="noun";match="Software is|Materials are">> furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the <<var;name="noun";match="Software|Materials">>."""

_ISC = """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
<<var;name="bullet";words="1">> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
<<var;name="bullet";words="1">> Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ENDORSEMENT = """<<var;name="bullet";words="1">> Neither the <<var;name="noun";match="name|names">> of
<<var;name="holder">> may be used to endorse or promote products derived from this software without specific prior
written permission."""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED <<var;name="holder">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'

_GPL_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>> version"""

_UNLICENSE = """This is free and unencumbered software released into the public domain.
<<beginOptional>>Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.<<endOptional>>"""

LICENSES = (
    *(
        (identifier.lower(), f"{SPDX_TAG} {identifier}")
        for identifier in _SPDX_IDENTIFIERS
    ),
    ("mit", _MIT),
    ("mit", f"{_LICENSED_UNDER_THE} MIT License"),
    ("isc", _ISC),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    (
        "apache-2.0",
        f"{_LICENSED_UNDER_THE} Apache License, <<beginOptional>>Version<<endOptional>> 2.0",
    ),
    ("gpl-2.0", f"{_GPL_NOTICE} 2"),
    (
        "gpl-2.0",
        f'{_LICENSED_UNDER_THE} GNU General Public License, <<var;name="version";match="version 2|v2">>',
    ),
    ("gpl-3.0", f"{_GPL_NOTICE} 3"),
    (
        "gpl-3.0",
        f'{_LICENSED_UNDER_THE} GNU General Public License, <<var;name="version";match="version 3|v3">>',
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("unlicense", _UNLICENSE),
    ("cc0-1.0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    (
        "cc-by-4.0",
        '<<var;name="title";match="CC BY|Creative Commons Attribution">> 4.0',
    ),
    (
        "cc-by-sa-4.0",
        '<<var;name="title";match="CC BY-SA|Creative Commons Attribution-ShareAlike">> 4.0',
    ),
    (
        "cc-by-nc-4.0",
        '<<var;name="title";match="CC BY-NC|Creative Commons Attribution-NonCommercial">> 4.0',
    ),
    (
        "cc-by-nd-4.0",
        '<<var;name="title";match="CC BY-ND|Creative Commons Attribution-NoDerivatives">> 4.0',
    ),
)
