"""Templates for detecting common licenses: short notices and the opening text of each license.

Keys are SPDX identifiers. Pass a mapping of the same form to `scan_licenses` to detect other licenses.
"""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "Unlicense": ("Unlicense",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "EPL-2.0": ("Eclipse Public License, Version 2.0",),
    "GPL-1.0-or-later": ("GNU General Public License",),
    "GPL-2.0": ("GNU General Public License, Version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, Version 3", "GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, Version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, Version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, Version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
}

_NOTICES = (
    "{}",
    "Licensed under {}",
    "This work is licensed under the {}",
    "Released under the {}",
)

# Publication dates that follow the license name in each title.
_DATES = {
    "Apache-2.0": "January 2004",
    "GPL-2.0": "June 1991",
    "GPL-3.0": "29 June 2007",
    "LGPL-2.1": "February 1999",
    "LGPL-3.0": "29 June 2007",
    "AGPL-3.0": "19 November 2007",
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the License, or "
    "(at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_OPENING_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may "
        "be used to endorse or promote products derived from this software without specific prior written "
        "permission."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
}

TEMPLATES: dict[str, list[str]] = {
    spdx_id: [
        f"SPDX-License-Identifier: {spdx_id}",
        *(notice.format(name) for name in names for notice in _NOTICES),
        *([f"{names[0]}, {_DATES[spdx_id]}"] if spdx_id in _DATES else []),
        *([_OPENING_TEXTS[spdx_id]] if spdx_id in _OPENING_TEXTS else []),
    ]
    for spdx_id, names in _NAMES.items()
} | {ALL_RIGHTS_RESERVED: ["All rights reserved."]}
