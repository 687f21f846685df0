import sys

from quoteloom.cli import main

sys.exit(main())
