"""Training data for the licence classifier: public licence names, standard notices and hard negatives."""

# Common names and distinctive notice sentences for each licence family.
TEMPLATES = {
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Expat License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ],
    "BSD": [
        "BSD License",
        "BSD 3-Clause",
        "BSD 2-Clause",
        "BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "ISC": [
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "MPL": [
        "Mozilla Public License",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv2",
        "GPLv3",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version",
    ],
    "AGPL": [
        "GNU Affero General Public License",
        "AGPL-3.0",
        "AGPLv3",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "public-domain": [
        "CC0 1.0",
        "Unlicense",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
}

# Phrases that introduce a licence grant.
GRANT_PHRASES = [
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "This work is licensed under a",
    "This project is distributed under the terms of the",
    "The text is available under the",
    "Use of this source code is governed by the",
    "This program is free software: you can redistribute it and/or modify it under the terms of the",
    "Copyright (c) the authors. License:",
    "SPDX-License-Identifier:",
]

# Licences outside the families above. Their names are out of vocabulary, so they generalize to any unknown licence.
OTHER_LICENCES = [
    "Eclipse Public License, Version 2.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Open Font License",
    "European Union Public Licence",
    "Academic Free License, version 3",
    "Zlib License",
    "EPL-2.0",
]

# Text that shares vocabulary with licence notices but does not grant a licence.
HARD_NEGATIVES = [
    "She studied at MIT and works on free software",
    "Wir fahren mit dem Zug",
    "The Apache lived in the south west",
    "Restart the Apache server after you modify this file",
    "He lost his driving license",
    "Ask a licensed electrician to do this work",
    "The park is open to the general public free of charge",
    "Version 2.0 was released in March, and version 3 is available now",
    "All seats are reserved",
    "Human rights apply to any person",
    "The gnu is an antelope",
    "Mozilla makes a browser that also runs on BSD",
    "The House of Commons debated creative writing",
    "Send me a copy and cc the publisher",
    "The domain is public, but the source code is confidential",
    "Smoking is strictly prohibited without written permission",
    "The following conditions are covered under the terms of the plan",
]

# N-grams starting with one of these stop words are excluded, so ordinary text matches very few features.
FUNCTION_WORDS = "a an and any are as at be by for from in is it of on or that the this to was with".split()
