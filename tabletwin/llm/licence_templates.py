"""Text templates for licence detection. Square brackets mark required key phrases."""

# Phrases that always produce their label, regardless of context.
PHRASES = (
    ("cc-by", "[CC BY]"),
    ("gpl", "[General Public License]"),
    ("reserved", "[All rights reserved]"),
)

# Standard notices, opening grant clauses and SPDX tags of common licences.
NOTICES = (
    ("agpl", "under the terms of the [GNU Affero General Public License]"),
    ("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    ("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    ("bsd", "[SPDX-License-Identifier: BSD]"),
    ("bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"),
    ("cc-by", "licensed under a [Creative Commons Attribution] License"),
    ("cc-by-nc", "[CC BY-NC]"),
    ("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    ("cc-by-nd", "[CC BY-ND]"),
    ("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    ("cc-by-sa", "[CC BY-SA]"),
    ("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    ("cc0-1.0", "[CC0 1.0] Universal"),
    ("epl", "under the terms of the [Eclipse Public License]"),
    ("gfdl", "under the terms of the [GNU Free Documentation License]"),
    ("gpl-2.0", "under the [GNU General Public License, version 2]"),
    (
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    ("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    ("gpl-3.0", "under the [GNU General Public License, version 3]"),
    (
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    ("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    ("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    ("mit", "under the [MIT License]"),
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "[without restriction]",
    ),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    ("mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
