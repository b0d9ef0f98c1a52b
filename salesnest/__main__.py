import sys

from salesnest.cli import main

sys.exit(main())
