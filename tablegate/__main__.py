import sys

from tablegate.cli import main

sys.exit(main())
