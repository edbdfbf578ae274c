import sys

from tabletwin.cli import main

sys.exit(main())
