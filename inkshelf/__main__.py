import sys

from inkshelf.cli import main

sys.exit(main())
