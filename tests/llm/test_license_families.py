"""Licence notices as they stand in real files get their own family, once."""

import pytest

from tradelens.llm import licenses

CASES = [
    ("cc-by-sa", "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"),
    ("cc-by", "Except where noted, content is licensed under a Creative Commons Attribution 4.0 International license."),
    ("lgpl", "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
             "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version."),
    ("agpl", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as\n"
             "published by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version."),
    ("gpl", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
            "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."),
    ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("apache", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.'),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
            "copyright notice and this permission notice appear in all copies."),
    ("boost", "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)"),
    ("epl", "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("lgpl", "SPDX-License-Identifier: LGPL-3.0-only"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
            ' files (the "Software"), to deal in the Software without restriction'),
]


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train_license_model(spark)


@pytest.mark.parametrize("mark", ["", "# ", " * "])
@pytest.mark.parametrize("family, notice", CASES)
def test_real_notices(model, family, notice, mark):
    text = "\n".join(mark + line for line in ["The boats go out at dawn.", "", *notice.split("\n"), "", "The mill is old."])
    assert [n[1] for n in model.notices(text)] == [family]
