import sys

from starsift.cli import main

sys.exit(main())
