"""Text templates for detecting common licenses."""

TEMPLATE_SCHEMA = "license STRING, category STRING, text STRING"

# Maps (SPDX identifier, category) to the license's common short notices and opening paragraph.
_LICENSE_TEXTS = {
    ("AGPL-3.0", "copyleft"): ["GNU Affero General Public License, version 3"],
    ("Apache-2.0", "permissive"): [
        "Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ],
    ("BSD-3-Clause", "permissive"): [
        "BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
        " promote products derived from this software without specific prior written permission.",
    ],
    ("CC-BY-4.0", "permissive"): [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ],
    ("CC-BY-NC-4.0", "noncommercial"): [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ],
    ("CC-BY-SA-4.0", "copyleft"): [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
    ],
    ("CC0-1.0", "public domain"): ["CC0 1.0 Universal"],
    ("GPL-2.0", "copyleft"): [
        "GNU General Public License, version 2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version.",
    ],
    ("GPL-3.0", "copyleft"): [
        "GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ],
    ("ISC", "permissive"): [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    ("LGPL-3.0", "copyleft"): ["GNU Lesser General Public License, version 3"],
    ("LicenseRef-All-Rights-Reserved", "proprietary"): ["All rights reserved"],
    ("MIT", "permissive"): [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:",
    ],
    ("MPL-2.0", "copyleft"): [
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    ("Unlicense", "public domain"): [
        "This is free and unencumbered software released into the public domain."
    ],
}

TEMPLATES = [
    (*license_and_category, text)
    for license_and_category, texts in _LICENSE_TEXTS.items()
    for text in texts
]
