from tableguard.cli import main

raise SystemExit(main())
