import sys

from adreach.cli import main

sys.exit(main())
