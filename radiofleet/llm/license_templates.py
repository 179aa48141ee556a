"""Built-in license templates: common one-line notices and the standard wording of each license."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# SPDX identifiers mapped to the license names used in notices.
LICENSE_NAMES = {
    "0BSD": ["Zero-Clause BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": [
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
        "CC BY-NC-ND 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
        "CC BY-NC-SA 4.0",
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
}

# SPDX suffixes that specify whether later versions of a GNU license apply.
_VERSION_SCOPES = ("only", "or-later")

# Format strings for one-line notices; the placeholder is the license name.
NOTICE_PHRASES = (
    "{}",
    "Licensed under the {}",
    "This work is licensed under the {}",
    "This project is released under the {}",
)

# Titles from the full texts of the longer licenses.
LICENSE_TITLES = {
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
}

# Standard license notices and permission grants.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
LICENSE_NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License. Unless required by applicable law or "
        'agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS.'
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LGPL-2.0": _GNU_NOTICE.format("Library General", "2"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means."
    ),
}

# Warranty disclaimers that usually follow the notices and grants above.
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
    "purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, "
    "indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of "
    "substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising "
    "in any way out of the use of this software, even if advised of the possibility of such damage."
)
_GNU_DISCLAIMER = (
    "This program is distributed in the hope that it will be useful, but without any warranty; without even the "
    "implied warranty of merchantability or fitness for a particular purpose. See the License for more details. You "
    "should have received a copy of the License along with this program; if not, write to the Free Software Foundation."
)
LICENSE_DISCLAIMERS = {
    **dict.fromkeys(
        ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0"),
        _GNU_DISCLAIMER,
    ),
    **dict.fromkeys(("BSD-2-Clause", "BSD-3-Clause"), _BSD_DISCLAIMER),
    "Apache-2.0": (
        "Without warranties or conditions of any kind, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License."
    ),
    "ISC": (
        'The software is provided "as is" and the author disclaims all warranties with regard to this software '
        "including all implied warranties of merchantability and fitness. In no event shall the author be liable for "
        "any special, direct, indirect, or consequential damages or any damages whatsoever."
    ),
    "MIT": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        'of the Software. The software is provided "as is", without warranty of any kind, express or implied, '
        "including but not limited to the warranties of merchantability, fitness for a particular purpose and "
        "noninfringement. In no event shall the authors or copyright holders be liable for any claim."
    ),
}


def builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in ``license`` and ``text`` rows. Add full license texts to match long files as a whole."""
    templates = [
        *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES),
        *(
            (spdx, f"SPDX-License-Identifier: {spdx}-{scope}")
            for spdx in LICENSE_NAMES
            if "GPL" in spdx
            for scope in _VERSION_SCOPES
        ),
        *(
            (spdx, phrase.format(name))
            for spdx, names in LICENSE_NAMES.items()
            for name in names
            for phrase in NOTICE_PHRASES
        ),
        *LICENSE_TITLES.items(),
        *LICENSE_NOTICES.items(),
        *(
            (spdx, f"{LICENSE_NOTICES[spdx]} {disclaimer}")
            for spdx, disclaimer in LICENSE_DISCLAIMERS.items()
        ),
    ]
    licenses, texts = (F.lit(list(column)) for column in zip(*templates))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(licenses, texts)))
        .toDF("license", "text")
    )
