"""Default license names and standard notices for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text that identifies a license. Matching ignores case and punctuation."""

    label: str
    text: str
    exact: bool = (
        False  # True for names, which must match word for word; notices may be edited or truncated
    )


# Names of the three most common license families.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License", exact=True),
    LicenseTemplate("apache", "Apache License", exact=True),
    LicenseTemplate("gpl", "General Public License", exact=True),
)

# Other license names, identifiers and short rights statements.
OTHER_NAME_TEMPLATES = (
    LicenseTemplate("agpl", "Affero General Public License", exact=True),
    LicenseTemplate("lgpl", "Lesser General Public License", exact=True),
    LicenseTemplate("mpl", "Mozilla Public License", exact=True),
    LicenseTemplate("epl", "Eclipse Public License", exact=True),
    LicenseTemplate("bsd-2-clause", "BSD 2-Clause", exact=True),
    LicenseTemplate("bsd-3-clause", "BSD 3-Clause", exact=True),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", exact=True),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache", exact=True),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL", exact=True),
    LicenseTemplate("cc0", "CC0 1.0", exact=True),
    LicenseTemplate("cc-by", "CC BY 4.0", exact=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0", exact=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", exact=True
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved", exact=True),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {0} as published by the Free Software Foundation, either version 3 of the License, or (at your option)
    any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}
    for more details."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

# The standard grant clause or file header of each license.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    ),
    LicenseTemplate(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    LicenseTemplate("gpl", _GNU_NOTICE.format("General Public License")),
    LicenseTemplate("lgpl", _GNU_NOTICE.format("Lesser General Public License")),
    LicenseTemplate("agpl", _GNU_NOTICE.format("Affero General Public License")),
    LicenseTemplate("bsd-2-clause", _BSD_CONDITIONS),
    LicenseTemplate(
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
)

TEMPLATES = (*FAMILY_NAME_TEMPLATES, *OTHER_NAME_TEMPLATES, *NOTICE_TEMPLATES)
