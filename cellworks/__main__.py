import sys

from cellworks.cli import main

sys.exit(main())
