"""Licence wordings as templates, by label.

``[[...]]`` is a region that may be missing, ``{{n}}`` stands for up to ``n`` replaceable words, such as names.
All other words are mandatory.  Case and punctuation do not count.
"""

#: Short phrases that name a licence wherever they stand.
PHRASES = {
    "mit": ["under the MIT license"],
    "apache-2": ["Apache License, Version 2"],
    "cc-by-nc": ["CC BY-NC"],
}

_WARRANTY_BSD = """
THIS SOFTWARE IS PROVIDED BY {{12}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {{12}} BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_CONDITIONS_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [[1]] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. [[2]] Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

#: Licence texts, notices and grants.
TEMPLATES = {
    "mit": [
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL {{12}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.
        """,
        "licensed under [[the terms of]] the MIT license",
        "SPDX-License-Identifier: MIT",
    ],
    "isc": [
        """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
        IS PROVIDED "AS IS" AND {{12}} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS.
        """,
        "SPDX-License-Identifier: ISC",
    ],
    "bsd-2-clause": [_CONDITIONS_BSD + _WARRANTY_BSD, "SPDX-License-Identifier: BSD-2-Clause"],
    "bsd-3-clause": [
        _CONDITIONS_BSD + """
        [[3]] Neither the name of {{12}} nor the names of [[its]] {{6}} contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.
        """ + _WARRANTY_BSD,
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "apache-2": [
        """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use {{4}} except in compliance with
        the License. You may obtain a copy of the License at [[http]] [[https]] www.apache.org/licenses/LICENSE-2.0
        """,
        "under the [[terms of the]] Apache 2[[.0]] license",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "gpl-2": [
        "GNU General Public License [[as published by the Free Software Foundation]] [[either]] version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "gpl-3": [
        "GNU General Public License [[as published by the Free Software Foundation]] [[either]] version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "SPDX-License-Identifier: LGPL"],
    "mpl-2": [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": ["under [[a]] [[the]] Creative Commons Attribution [[4.0]] [[3.0]] [[International]] license"],
    "cc-by-sa": ["under [[a]] [[the]] Creative Commons Attribution-ShareAlike", "licensed under CC BY-SA"],
    "cc-by-nc": ["under [[a]] [[the]] Creative Commons Attribution-NonCommercial"],
    "cc0": ["CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}
