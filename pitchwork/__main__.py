from pitchwork.cli import main

raise SystemExit(main())
