import sys

from billwright.cli import main

sys.exit(main())
