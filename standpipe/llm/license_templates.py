"""Default phrases and templates for license detection."""

# Maps phrases that explicitly name a license to their labels.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (name, label, text) for short notices and distinctive paragraphs from the license texts.
# Notices are trimmed to the words that distinguish a license from similar ones.
LICENSE_TEMPLATES = (
    ("mit-notice", "mit", "MIT License"),
    ("mit-tag", "mit", "SPDX-License-Identifier: MIT"),
    (
        "mit-grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("apache-notice", "apache", "Apache License, Version 2.0"),
    ("apache-tag", "apache", "SPDX-License-Identifier: Apache"),
    ("apache-address", "apache", "apache.org/licenses/LICENSE-2.0"),
    ("gpl-notice", "gpl", "GNU General Public License"),
    ("gpl-tag", "gpl", "SPDX-License-Identifier: GPL"),
    (
        "gpl-grant",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    ("lgpl-notice", "lgpl", "GNU Lesser General Public License"),
    ("lgpl-tag", "lgpl", "SPDX-License-Identifier: LGPL"),
    ("agpl-notice", "agpl", "GNU Affero General Public License"),
    ("agpl-tag", "agpl", "SPDX-License-Identifier: AGPL"),
    ("mpl-notice", "mpl", "Mozilla Public License"),
    (
        "mpl-header",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    ("epl-notice", "epl", "Eclipse Public License"),
    ("bsd-tag", "bsd", "SPDX-License-Identifier: BSD"),
    (
        "bsd-grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc-grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    (
        "zlib-grant",
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
    ),
    (
        "unlicense-dedication",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0-notice", "cc0", "CC0 1.0"),
    ("cc-by-notice", "cc-by", "CC BY 4.0"),
    ("cc-by-name", "cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-sa-notice", "cc-by-sa", "CC BY-SA"),
    ("cc-by-sa-name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc-notice", "cc-by-nc", "CC BY-NC"),
    ("cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc-sa-notice", "cc-by-nc-sa", "CC BY-NC-SA"),
    ("cc-by-nc-sa-name", "cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd-notice", "cc-by-nc-nd", "CC BY-NC-ND"),
    ("cc-by-nc-nd-name", "cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    ("cc-by-nd-notice", "cc-by-nd", "CC BY-ND"),
    ("cc-by-nd-name", "cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("reserved-notice", "all-rights-reserved", "All rights reserved"),
)
