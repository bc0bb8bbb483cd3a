from itertools import count

import pytest
